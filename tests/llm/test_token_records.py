"""Test the binary format, round trip and corruption detection of token records."""

import io
import random
import shutil
import struct
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hitloom.llm import framing, token_records
from hitloom.llm.tokenization import LibraryEncoder, default_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

TEXTS = [*EDGE_CASE_TEXTS, *(random_text(size, size) for size in range(40))]
ROWS = [
    (None, "no id"),
    *enumerate(TEXTS, start=-3),
    (2**40, "twice"),
    (2**40, "twice"),
]


def plain_crc32c(message):
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def masked_crc(message):
    crc = plain_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "token ids"
    docs = with_conflicting_columns(
        make_documents_df(spark, random.Random(0).sample(ROWS, len(ROWS)))
    )
    token_records.write_token_records(
        docs, str(path), LibraryEncoder(default_tokenizer_file()), 1
    )
    return path


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in ROWS
    ]
    return list(
        zip((doc_id for doc_id, _ in ROWS), accumulate(map(len, ids), initial=0), ids)
    )


def test_crc32c_matches_reference_for_any_length():
    messages = [
        b"123456789",
        *(random.Random(n).randbytes(n) for n in [*range(200), 9_999]),
    ]
    assert framing.crc32c(messages).tolist() == list(map(plain_crc32c, messages))
    assert plain_crc32c(messages[0]) == 0xE3069283


def test_detects_corrupt_or_truncated_frames():
    data = b"".join(framing.encode_frames([b"first", b"", b"third"]))
    bit_flipped = [
        data[:i] + bytes([data[i] ^ 4]) + data[i + 1 :] for i in range(len(data))
    ]
    for corrupted in [*bit_flipped, data[:-1], data + b"x"]:
        with pytest.raises(framing.CorruptRecord):
            framing.decode_frames(list(framing.split_frames(io.BytesIO(corrupted))))


def test_shards_match_documented_format_in_doc_id_order(written, expected):
    def encode_record(doc_id, ids):
        payload = struct.pack(
            f"<qHH{len(ids)}H", doc_id or 0, doc_id is not None, 2, *ids
        )
        length = struct.pack("<Q", len(payload))
        return length + masked_crc(length) + payload + masked_crc(payload)

    shards = sorted((written / "records").iterdir())
    assert len(shards) == 3
    stored_bytes = b"".join(shard.read_bytes() for shard in shards)
    assert stored_bytes == b"".join(
        encode_record(doc_id, ids) for doc_id, _, ids in expected
    )


def test_sequential_and_shuffled_reads_round_trip(spark, written, expected):
    assert_same_rows(token_records.read_token_records(spark, str(written)), expected)
    shuffled, same_seed_rows, other_seed_rows = (
        collect_tuples(token_records.read_shuffled(spark, str(written), seed))
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows
    assert shuffled != expected == sorted(shuffled, key=lambda row: row[1])


def test_read_fails_on_truncated_shard(spark, written, tmp_path):
    copy_dir = shutil.copytree(written, tmp_path / "copy")
    (copy_dir / "records" / "part-000001.tfrecord").write_bytes(b"")
    with pytest.raises(PythonException, match="CorruptRecord"):
        token_records.read_token_records(spark, str(copy_dir)).collect()


def test_large_token_ids_use_four_bytes_and_output_is_not_overwritten(spark, tmp_path):
    docs = make_documents_df(spark, [(7, "a")])
    encoder = LibraryEncoder(default_tokenizer_file())
    token_records.write_token_records(docs, f"{tmp_path}/wide", encoder, end_id=70_000)
    records_df = token_records.read_token_records(spark, f"{tmp_path}/wide")
    assert collect_tuples(records_df) == [(7, 0, [320, 70_000])]
    with pytest.raises(FileExistsError):
        token_records.write_token_records(docs, f"{tmp_path}/wide", encoder, end_id=1)
