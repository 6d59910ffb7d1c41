"""Token files against the tokenizer itself, and what their layout allows."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import token_files
from fleetlake.session import fresh_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    odd = {0: None, 1: "", 2: " ", 3: "<|endoftext|> is text here", 4: "  two  spaces \n\n and\ttabs ", 5: "日本語 текст 😀", 6: "x" * 200_000, 7: "it's 12 o'clock"}
    return odd | {i: f"document {i} has its own words, {i * 7919} of them " * (i % 9 + 1) for i in range(10, 400)}


def written(spark, texts, encoding, monkeypatch):
    # Small files, groups and pages, so that there are several of each.
    for name, value in (("FILE_TEXT", 200_000), ("ROW_GROUP_BYTES", 8_000), ("PAGE_BYTES", 1000), ("PAGE_ROWS", 20)):
        monkeypatch.setattr(token_files, name, value)
    path = fresh_dir(spark, "token-files")
    # Rows come in falling order; an extra column carries a name that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "t") for i, t in reversed(texts.items())] + [(None, "lost", "t")], "doc_id long, text string, tokens string")
    token_files.write(docs, VOCABULARY, path, encoding)
    return path


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_round_trip(spark, texts, encoding, monkeypatch):
    path = written(spark, texts, encoding, monkeypatch)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    want, start = {}, 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        want[i], start = (start, len(ids), ids), start + len(ids)
    rows = token_files.with_starts(token_files.read(spark, path)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.tokens) for r in rows} == want and len(rows) == len(want)
    assert tokenizer.decode(want[4][2][:-1]) == texts[4]

    files = sorted(glob.glob(path.removeprefix("file:") + "/*.parquet"))
    assert len(files) > 1
    stored_ids = [i for f in files for i in pq.read_table(f, columns=["doc_id"])["doc_id"].to_pylist()]
    assert stored_ids == sorted(texts)
    ids = pq.ParquetFile(files[-1]).metadata.row_group(0).column(2)
    assert pq.ParquetFile(files[-1]).metadata.num_row_groups > 1 and ids.has_column_index and ids.has_offset_index
    assert ("DELTA_BINARY_PACKED" in ids.encodings) == (encoding == "delta")
    assert ids.has_dictionary_page == (encoding == "dictionary")


def test_reads_in_part(spark, texts, monkeypatch):
    path = written(spark, texts, "dictionary", monkeypatch)
    assert [r.doc_id for r in token_files.read(spark, path, 17, 20).orderBy("doc_id").collect()] == [17, 18, 19, 20]
    plan = token_files.read(spark, path, 17, 20)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(doc_id,17)" in plan and "LessThanOrEqual(doc_id,20)" in plan
    lengths = token_files.with_starts(token_files.read(spark, path).select("doc_id", "n_tokens"))
    assert "tokens:array" not in lengths._jdf.queryExecution().executedPlan().toString()


def test_empty_table_repeated_rows_and_unknown_encoding(spark):
    path = fresh_dir(spark, "token-files")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, path)
    assert token_files.with_starts(token_files.read(spark, path)).collect() == []
    path = fresh_dir(spark, "token-files")
    token_files.write(spark.createDataFrame([(2, "b"), (1, "a"), (1, "a")], "doc_id long, text string"), VOCABULARY, path)
    rows = token_files.with_starts(token_files.read(spark, path).select("doc_id", "n_tokens")).orderBy("start").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 0), (1, 2, 2), (2, 2, 4)]
    with pytest.raises(ValueError):
        token_files.write(spark.createDataFrame([(1, "a")], "doc_id long, text string"), VOCABULARY, path, "plain")
