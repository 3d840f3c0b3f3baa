SELECT book_id, total_chapters, completed_chapters, distinct_total, distinct_completed,
    total_chapters > distinct_total OR completed_chapters > distinct_completed AS inflated
FROM counters
