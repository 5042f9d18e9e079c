import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from evenstep.llm.words import hash_words
from tests.llm.made_up import lower_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\x00",
    "\x08",
    "\x0e",
    "\x1f",
    "abcdefg",
    "x" * 15,
    *" \t\n\x0b\x0c\r",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, word_counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in lower_words(text)]
    assert word_counts.tolist() == [len(lower_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
