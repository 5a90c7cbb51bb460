"""Word hashes over Arrow columns."""

import pyarrow as pa

from meterflow.llm.text_blocks import TextBlock


def test_long_words_of_a_regular_pattern_differ():
    # Made-up words: the parity of the ones in a position picks the letter, the second word swaps the letters.
    for size in (16, 17, 1024, 4096):
        word = "".join("ab"[i.bit_count() % 2] for i in range(size))
        other = word.translate({97: 98, 98: 97})
        h = TextBlock(pa.array([f"{word} {other}", None, word])).word_hashes()
        assert h[0] != h[1] and h[0] == h[2], size


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    text = "one twenty-two-letters-long one twenty-two-letters-long"
    block = TextBlock(pa.array(["x", text]))
    h = block.word_hashes().tolist()
    assert h[1:3] == h[3:] and len(set(h)) == 3
