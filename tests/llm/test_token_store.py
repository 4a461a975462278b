import io
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from stationflow.llm import queries, token_store
from stationflow.llm.seekable_zstd import SeekableReader, SeekableWriter
from stationflow.llm.token_store import ShardReader, ShardWriter, TokenStore
from stationflow.llm.tokenizing import Encoder
from tests.helpers import sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sample_texts,
    table,
)

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "7",
]
PIECES += ["'s", "'", ".", ",", "!?", "😀", "語", "<|endoftext|>"]


def reference_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_stream(
    rows: list[tuple], tokenizer_file: str, end_id: int = 0
) -> list[tuple]:
    encode = reference_encoder(tokenizer_file)
    start = 0
    stream = []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*encode(text), end_id], "<u4")
        stream.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    return stream


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_file, name):
    path = Path(tokenizer_file).with_name(name)
    encoder = Encoder(path.read_text("utf-8"))
    encode = reference_encoder(str(path))

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(
        st.lists(st.lists(st.sampled_from(PIECES)).map("".join) | st.text(), max_size=4)
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
            map(encode, texts)
        )

    assert_encodings_match()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_store_round_trips_in_doc_id_order(spark, tmp_path, tokenizer_file, end_id):
    rng = random.Random(6)
    texts = EDGE_CASE_TEXTS + [random_text(rng, rng.randrange(80)) for _ in range(100)]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *[(2**62, "again")] * 60,
    ]
    docs = make_corpus(spark, [*rows, (None, "no id")])
    store_dir = f"{tmp_path}/a store"
    store = TokenStore.write(
        docs, store_dir, tokenizer_file, end_id, 512, docs_per_task=30
    )
    expected = expected_token_stream(rows, tokenizer_file, end_id)
    assert sorted_rows(store.read()) == expected
    assert store.shards().count() > 3

    doc_ids = [rows[5][0], rows[50][0], rows[50][0], 999, None]
    doc_ids_df = table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")
    reopened = TokenStore(spark, store_dir)
    assert sorted_rows(reopened.read(doc_ids_df)) == [
        row for row in expected if row[0] in doc_ids
    ]


def test_full_shards_roll_over_and_orphan_files_are_ignored(
    spark, tmp_path, tokenizer_file
):
    rows = [(doc_id, f"long{doc_id} " * 400_000) for doc_id in range(5)]
    store = TokenStore.write(
        make_corpus(spark, rows), str(tmp_path), tokenizer_file, shard_tokens=10
    )
    (tmp_path / "tokens" / "half-written.zst").write_bytes(b"cut off")
    sizes = sorted_rows(store.read().selectExpr("doc_id", "start", "length(ids)"))
    assert sizes == [(doc_id, 800_002 * doc_id, 4 * 800_002) for doc_id in range(5)]
    assert store.shards().count() == 5


def test_corruption_fails_only_reads_of_the_affected_frame(
    spark, tmp_path, tokenizer_file
):
    rows = [(doc_id, random_text(random.Random(doc_id), 50)) for doc_id in range(20)]
    store = TokenStore.write(
        make_corpus(spark, rows), str(tmp_path), tokenizer_file, frame_bytes=1
    )
    path = tmp_path / "tokens" / store.shards().filter("start = 0").first().file
    # Flip one bit to corrupt the first frame.
    content = bytearray(path.read_bytes())
    content[60] ^= 1
    path.write_bytes(content)
    with path.open("rb") as source:
        shard = ShardReader(source)
        assert shard.ids(1).tolist() == [
            *reference_encoder(tokenizer_file)(rows[1][1]),
            0,
        ]
        with pytest.raises(OSError, match="frame 0"):
            shard.ids(0)
    assert store.read(spark.range(1, 20).toDF("doc_id")).count() == 19


def test_seekable_file_is_readable_by_standard_zstd_decompressor():
    file = io.BytesIO()
    writer = SeekableWriter(file)
    for content in (b"one", b"", b"three" * 100):
        writer.add_frame(content)
    writer.finish()
    reader = zstandard.ZstdDecompressor().stream_reader(
        file.getvalue(), read_across_frames=True
    )
    assert reader.read() == b"one" + b"three" * 100
    assert [SeekableReader(file).frame(n) for n in (1, 0)] == [b"", b"one"]
    with pytest.raises(OSError, match="seek table"):
        SeekableReader(io.BytesIO(file.getvalue()[:-1]))


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    assert (
        TokenStore.write(make_corpus(spark, []), str(tmp_path), tokenizer_file)
        .read()
        .isEmpty()
    )
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(make_corpus(spark, [(1, "a")]), str(tmp_path), tokenizer_file)


def test_token_shards_report_on_sample_corpus(spark, sample_dir, tokenizer_file):
    stream = expected_token_stream(
        list(sample_texts(sample_dir).items()), tokenizer_file
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids)) for doc_id, start, ids in stream
    ]
    assert sorted_rows(queries.token_shards(spark, sample_dir)) == expected


def test_store_excludes_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    class FailOnceShardWriter(ShardWriter):
        def finish(self):
            result = super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")
            return result

    monkeypatch.setattr(token_store, "ShardWriter", FailOnceShardWriter)
    rng = random.Random(8)
    rows = [(doc_id, random_text(rng, 30)) for doc_id in range(60)]
    store = TokenStore.write(make_corpus(spark, rows), str(tmp_path), tokenizer_file)
    assert len(list(tmp_path.glob("tokens/*.zst"))) == 2 * store.shards().count()
    assert sorted_rows(store.read()) == expected_token_stream(rows, tokenizer_file)
