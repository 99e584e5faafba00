import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, rpad

from tests.llm.support import words_of
from tripframe.llm.batches import (
    BATCH_BYTES,
    slices_by_bytes,
    limit_batch_bytes,
    split_words,
)

TEXTS = st.lists(st.none() | st.text("abé \t\n\x0b\x1c\xa0", max_size=40), max_size=12)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_slices_cover_each_text_once_and_split_into_expected_words(texts, slice_bytes):
    column, actual = pa.array(texts, pa.string()), []
    for row_slice in slices_by_bytes(column, slice_bytes):
        vocabulary, codes, offsets = split_words(column[row_slice])
        words = vocabulary.take(codes).to_pylist()
        actual += [words[start:end] for start, end in zip(offsets, offsets[1:])]
        assert (
            sum(len((text or "").encode()) for text in texts[row_slice][:-1])
            <= 1.5 * slice_bytes
        )
    assert actual == list(map(words_of, texts))


def test_limit_batch_bytes_caps_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    limit_batch_bytes(session)
    texts_df = session.range(300, numPartitions=1).select(
        rpad(col("id").cast("string"), 10**5, "x")
    )
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "size long").collect()).size
        < 1.1 * BATCH_BYTES
    )
