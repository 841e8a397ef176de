import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from platewise.llm.token_counts import scan_token_files
from tests.support import collect_sorted_rows

END_TOKEN = 0x0100
FILES = {
    "plain.bin": [5, 6, END_TOKEN, 7, END_TOKEN],
    "empty documents%20.bin": [END_TOKEN, END_TOKEN, 5, END_TOKEN, END_TOKEN],
    "equal.bin": [1, 2, END_TOKEN] * 9,
    "open.bin": [1, END_TOKEN, 2, 3],
    "no-separator.bin": [9] * 23,
    "long.bin": [1, END_TOKEN, *[3] * 200, END_TOKEN, 4, END_TOKEN],
    # The separator's byte pattern spans the first two token IDs and must not match there.
    "straddling.bin": [0x0007, 0x0701, END_TOKEN],
    "empty.bin": [],
    "random.bin": np.random.default_rng(0)
    .choice([END_TOKEN, 1, 2, 3, 4, 5], 300)
    .tolist(),
}


def expected_documents():
    for name, tokens in FILES.items():
        start = doc_index = 0
        for offset, token in enumerate(tokens):
            if token == END_TOKEN:
                yield name, doc_index, start, offset - start, True
                start, doc_index = offset + 1, doc_index + 1
        if start < len(tokens):
            yield name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), (">i4", 7), ("<u2", 10_000)]
)
def test_reassembles_documents_across_blocks_and_spans(
    spark, tmp_path, dtype, block_tokens
):
    for name, tokens in FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    scanned_df = scan_token_files(
        spark, str(tmp_path), END_TOKEN, dtype, block_tokens, span_blocks=4
    )
    result = scanned_df.withColumn("file", substring_index("file", "/", -1))
    assert collect_sorted_rows(result) == sorted(expected_documents())


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert scan_token_files(spark, str(tmp_path), END_TOKEN).count() == 0


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole ids"):
        scan_token_files(spark, str(tmp_path), END_TOKEN)


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError):
        scan_token_files(spark, str(tmp_path), 70_000)
