SELECT message_id, book_id, cause, total_chapters, completed_chapters FROM completions
