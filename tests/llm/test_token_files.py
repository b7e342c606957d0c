"""Test token counts read from flat files against counts computed in memory."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, substring_index
from tokenizers import Tokenizer

from clickmere.llm.shards import plan_byte_ranges, write_shards
from clickmere.llm.token_files import count_tokens, write_token_files
from clickmere.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpus import TEXTS_SCHEMA, prose
from tests.rows import collect_sorted_tuples

SEPARATOR_TOKEN_ID = 50_256


def with_file_name(counts):
    return counts.withColumn("file_name", substring_index("file", "/", -1))


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 7), (">u4", 64), ("<u2", 2**23)]
)
def test_counts_are_independent_of_block_size(spark, tmp_path, id_type, block_tokens):
    lengths_by_file = {
        "a": [0, 0, 4, 6, 0, 150, 1],
        "b": [6],
        "c": [0],
        "d": [3, 40],
        "e": [30],
        "f": [],
    }
    corpus_dir = tmp_path / "50% of a corpus"
    expected = []
    corpus_dir.mkdir()
    for name, lengths in lengths_by_file.items():
        ids = []
        for index, length in enumerate(lengths):
            terminated = name not in "de" or index + 1 < len(lengths)
            expected.append((name, index, len(ids), length, terminated))
            # A misaligned read across these two token IDs would decode as a separator.
            ids += (
                [0x5000, 0x00C4] * (length // 2)
                + [1] * (length % 2)
                + [SEPARATOR_TOKEN_ID] * terminated
            )
        np.array(ids, id_type).tofile(corpus_dir / name)

    counts = with_file_name(
        count_tokens(spark, str(corpus_dir), SEPARATOR_TOKEN_ID, id_type, block_tokens)
    )
    assert (
        collect_sorted_tuples(
            counts, "file_name", "doc_index", "start", "n_tokens", "terminated"
        )
        == expected
    )


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(PythonException, match="ends within an id"):
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)


def test_written_token_counts_match_reference_tokenizer(spark, frame, tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a <|endoftext|> b"),
        (4, prose(4, 400_000)),
    ]
    rows += [(5, prose(5))] * 2
    docs = frame(TEXTS_SCHEMA, rows).withColumn("doc_index", lit("mine")).repartition(3)
    encoder = TextEncoder(spark, literal_specials=True)

    assert write_token_files(
        docs.limit(0), str(tmp_path), encoder, SEPARATOR_TOKEN_ID
    ).isEmpty()
    assert count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).isEmpty()
    manifest = write_token_files(docs, str(tmp_path), encoder, SEPARATOR_TOKEN_ID)
    counts = with_file_name(
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID, block_tokens=100_000)
    )
    actual = collect_sorted_tuples(
        counts.join(manifest, ["file_name", "doc_index"], "outer"), "doc_id", "n_tokens"
    )
    assert actual == [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    ]


def test_rejects_ambiguous_separator_and_dtype_overflow(spark, frame, tmp_path):
    docs = frame(TEXTS_SCHEMA, [])
    encoder = TextEncoder(spark)
    with pytest.raises(ValueError, match="within a document"):
        write_token_files(docs, str(tmp_path), encoder, SEPARATOR_TOKEN_ID)
    with pytest.raises(ValueError, match="do not fit"):
        write_token_files(docs, str(tmp_path), encoder, 2**16)


def test_failed_task_output_is_not_visible_to_readers(spark, tmp_path):
    def write_then_fail(batches, file):
        file.write(b"half")
        yield pa.record_batch({"n": [1]})
        raise OSError("lost the executor")

    with pytest.raises(PythonException, match="lost the executor"):
        write_shards(spark.range(1), str(tmp_path), ".bin", write_then_fail, "n long")
    assert any(Path(tmp_path).iterdir())
    assert plan_byte_ranges(spark, str(tmp_path), 10).isEmpty()
