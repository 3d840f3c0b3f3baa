"""Playing time of MPEG Layer III audio, read from the frames themselves."""

from __future__ import annotations

from collections import Counter

#: Bits per second of a frame, in thousands, by the 4-bit rate index of its header; 0 has no fixed rate.
KILOBITS_1 = (0, 32, 40, 48, 56, 64, 80, 96, 112, 128, 160, 192, 224, 256, 320)
KILOBITS_2 = (0, 8, 16, 24, 32, 40, 48, 56, 64, 80, 96, 112, 128, 144, 160)
#: Samples per second by the 2-bit index, for each 2-bit version (3 is MPEG-1, 2 MPEG-2, 0 MPEG-2.5).
RATES = {3: (44100, 48000, 32000), 2: (22050, 24000, 16000), 0: (11025, 12000, 8000)}


def _frame(second: int, third: int) -> tuple[int, int, int] | None:
    """(bytes, samples, rate) of a frame by the second and third byte of its header."""
    version, layer = second >> 3 & 3, second >> 1 & 3
    bits, rate = third >> 4, third >> 2 & 3
    if second < 0xE0 or version == 1 or layer != 1 or bits in (0, 15) or rate == 3:
        return None
    samples = 1152 if version == 3 else 576
    kilobits = (KILOBITS_1 if version == 3 else KILOBITS_2)[bits]
    return samples // 8 * kilobits * 1000 // RATES[version][rate] + (third >> 1 & 1), samples, RATES[version][rate]


FRAMES = {(second, third): _frame(second, third) for second in range(256) for third in range(256)}


def seconds_of(audio: bytes | None) -> float | None:
    """Length of all complete frames from the first byte on; None if there is none.

    ID3 tags before, between and after frames are skipped whole. Reading ends at the first
    place that holds neither a tag nor a complete frame.
    """
    audio, at, frames = audio or b"", 0, Counter()
    while at + 4 <= len(audio):
        if audio[at] == 0xFF:
            frame = FRAMES[audio[at + 1], audio[at + 2]]
            if frame is None or at + frame[0] > len(audio):
                break
            frames[frame[1:]] += 1
            at += frame[0]
        elif audio[at:at + 3] == b"ID3" and at + 10 <= len(audio):
            size = 0
            for byte in audio[at + 6:at + 10]:
                size = size << 7 | byte & 0x7F
            # A tag may repeat its header at the end.
            at += 10 + size + (10 if audio[at + 5] & 0x10 else 0)
        elif audio[at:at + 3] == b"TAG":
            at += 128
        else:
            break
    return sum(n * samples / rate for (samples, rate), n in sorted(frames.items())) if frames else None
