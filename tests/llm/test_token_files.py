"""Round-trip tests for writing and reading token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from freshet.llm import token_files
from freshet.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from freshet.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    documents,
    sort_by_id_and_text,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def serialize_token_ids(ids, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for batch in np.array_split(np.array(ids, "<u4"), 3):
        writer.append(pa.array([7]), np.array([len(batch)]), batch)
    writer.finish()
    return stream.getvalue().to_pybytes()


def assert_round_trip(spark, folder, rows, end_id):
    rows = sort_by_id_and_text(rows)
    expected_ids = [
        [*ids, end_id]
        for ids in get_reference_token_ids(TOKENIZER_FILE, [text for _, text in rows])
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected_ids)
    ]


@pytest.mark.parametrize("layout", [PlaneLayout(5, 1, 32), PlaneLayout(8, 8, 4)])
@given(ids=st.lists(st.integers(0, 2**32 - 1), max_size=40), data=st.data())
@settings(deadline=None)
def test_arbitrary_range_round_trips(layout, ids, data):
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = PlaneReader(pa.BufferReader(serialize_token_ids(ids, layout)))
    assert reader.read(start, end).tolist() == ids[start:end]


def test_detects_corruption_and_reads_intact_chunks():
    content = bytearray(serialize_token_ids(range(1000), PlaneLayout(100, 8, 2)))
    # Deliberately corrupt the file: flip a bit in its first chunk, then truncate it.
    content[20] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(100, 1000).tolist() == list(range(100, 1000))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 1), (1, 70_000)])
def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, plane_bits, end_id):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, n % 90)) for n in range(1000, 1300)
    ]
    write_args = (
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER_FILE),
        end_id,
    )
    manifest_df = write_token_files(
        *write_args, plane_bits, chunk_ids=4099, shard_bytes=30_000
    )
    assert_round_trip(spark, tmp_path, rows, end_id)
    files = manifest_df.collect()
    total_bytes = sum((tmp_path / file.file_name).stat().st_size for file in files)
    assert len(files) > 2 and total_bytes < 2 * sum(file.n_tokens for file in files)
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_retried_write_task_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    class FailOnceWriter(PlaneWriter):
        def finish(self):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")
            super().finish()

    monkeypatch.setattr(token_files, "PlaneWriter", FailOnceWriter)
    rows = [(n, generate_text(n, 50)) for n in range(20)]
    write_token_files(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert_round_trip(spark, tmp_path, rows, 1)
    assert not list(tmp_path.glob(".*.part"))


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
