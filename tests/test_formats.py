"""Test Avro, JSON and CSV against golden bytes and reference codecs, with synthetic corrupt data."""

import csv as standard_csv
import itertools
import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hitloom.formats import avro, avro_batches, csv, json
from hitloom.operators.messages import (
    decode_any_format,
    decode_valid_messages,
    encode_messages,
)
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.csv_files import export_csv, read_csv_export
from tests.odd_data import make_edge_case_requests
from tests.plain_codecs import from_avro, from_csv, from_json, to_avro, to_csv, to_json
from tests.support import (
    REQUEST_ARROW_SCHEMA,
    Request,
    make_arrow_table,
    make_df,
    make_log_df,
    message,
    make_requests_df,
    collect_tuples,
)

GOLDEN_REQUESTS = [
    Request("a", "o", "1.2.3.4", "Chrome", 1_500_000_000, 1.5, -2.25, 10.0),
    Request("b", "", "", None, 0, 0.0, 0.0, 0.0),
    Request("c", "é", "i", "", -1, -89.0, 179.0, 0.0001),
    Request("d", " o ", "i", 'x, "y"', 1, 0.0, 0.0, 1.0),
]
# As written by Apache Avro's Java library.
GOLDEN_AVRO_HEX = [
    "0261026f0e312e322e332e34020c4368726f6d6580bcc1960b"
    "000000000000f83f00000000000002c00000000000002440",
    "026200000000000000000000000000000000000000000000000000000000",
    "026304c3a9026902000100000000004056c000000000006066402d431cebe2361a3f",
    "026406206f200269020c782c202279220200000000000000000000000000000000000000000000f03f",
]
AVRO = to_avro(GOLDEN_REQUESTS[0])
JSON = to_json(GOLDEN_REQUESTS[0])


def encode_requests(spark, codec, requests):
    return [
        value
        for (value,) in make_requests_df(spark, requests)
        .select(codec.encode())
        .collect()
    ]


def decode_payloads(spark, codec, payloads):
    """Return an (error, request) pair for each payload, where exactly one element is None."""
    rows = (
        codec.decode(make_df(spark, payload=payloads), F.col("payload"))
        .drop("payload")
        .collect()
    )
    assert all(set(fields) == {None} for error, *fields in rows if error)
    return [(error, None if error else Request(*fields)) for error, *fields in rows]


def mutate_payloads(originals, fragments, num_payloads):
    """Yield payload copies with one or two short random deletions, replacements or insertions."""
    rng = random.Random(0)
    for value in rng.choices(originals, k=num_payloads):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(fragments)
                + value[pos + rng.choice([0, 0, 1, 3]) :]
            )
        yield value


def assert_matches_reference_decoder(spark, codec, reference_decode, payloads):
    # Compare reprs so that -0.0 differs from 0.0 and NaN equals NaN.
    for payload, (_, request) in zip(payloads, decode_payloads(spark, codec, payloads)):
        assert repr(request) == repr(reference_decode(payload)), payload


def test_avro_matches_golden_bytes(spark):
    assert [
        value.hex() for value in encode_requests(spark, avro, GOLDEN_REQUESTS)
    ] == GOLDEN_AVRO_HEX
    decoded = decode_payloads(
        spark, avro, [bytes.fromhex(value) for value in GOLDEN_AVRO_HEX]
    )
    assert decoded == [(None, request) for request in GOLDEN_REQUESTS]


def test_avro_reports_decode_errors(spark):
    cases = {
        None: "missing",
        b"": "empty",
        AVRO[:-1]: "cut_short",
        AVRO[:3]: "cut_short",
        b"\xfe" + b"\xff" * 8 + b"\x01" + AVRO: "cut_short",
        AVRO + b"\x00": "trailing_bytes",
        AVRO.replace(b"\x02\x0cChrome", b"\x04\x0cChrome"): "bad_union_branch",
        AVRO.replace(b"Chrome", b"Chr\xed\xa0\x80"): "bad_utf8",
        b"\x80" * 10 + AVRO: "bad_integer",
        JSON: "negative_length",
    }
    assert [error for error, _ in decode_payloads(spark, avro, list(cases))] == list(
        cases.values()
    )


def test_avro_matches_reference_decoder_on_corrupt_records(spark):
    originals = [
        to_avro(request)
        for request in GOLDEN_REQUESTS + make_edge_case_requests(30, seed=1)
    ]
    fragments = [
        b"",
        b"\x00",
        b"\x01",
        b"\x02",
        b"\x80",
        b"\x82\x00",
        b"\xff",
        b"\xff" * 9,
        b"a",
    ]
    assert_matches_reference_decoder(
        spark, avro, from_avro, list(mutate_payloads(originals, fragments, 20_000))
    )


request_strategy = st.builds(
    Request,
    *[st.text()] * 3,
    st.none() | st.text(),
    st.integers(-(2**63), 2**63 - 1),
    *[st.floats()] * 3,
)


@settings(deadline=None, database=None)
@given(st.lists(request_strategy), st.integers(0, 3))
def test_avro_batches_round_trip_arbitrary_values_and_slices(requests, offset):
    batch = (
        make_arrow_table(requests, REQUEST_ARROW_SCHEMA)
        .to_struct_array()
        .combine_chunks()
    )
    encoded = avro_batches.encode_batch(batch[offset:])
    assert encoded.to_pylist() == [to_avro(request) for request in requests[offset:]]
    decoded = avro_batches.decode_batch(encoded[1:], REQUEST_COLUMNS).to_pylist()
    assert repr([Request(*list(row.values())[1:]) for row in decoded]) == repr(
        requests[offset + 1 :]
    )


def test_json_preserves_field_order_and_omits_only_null_user_agent(spark):
    assert [
        value.decode() for value in encode_requests(spark, json, GOLDEN_REQUESTS[1:3])
    ] == [
        '{"uuid":"b","origin":"","ip":"","timestamp":0,"latitude":0.0,"longitude":0.0,"price":0.0}',
        '{"uuid":"c","origin":"é","ip":"i","userAgent":"","timestamp":-1,"latitude":-89.0,'
        '"longitude":179.0,"price":1.0E-4}',
    ]


def test_json_reports_decode_errors(spark):
    cases = {
        None: "missing",
        b"": "empty",
        JSON.replace(b"Chrome", b"\xff"): "bad_utf8",
        b"{bad": "malformed",
        JSON + JSON: "malformed",
        b"[" + JSON + b"]": "malformed",
        JSON.replace(b',"price":10.0', b""): "bad_member",
        JSON.replace(b'"a"', b"7"): "bad_member",
        b" \r\n\t" + JSON + b" \r\n\t": None,
    }
    assert [error for error, _ in decode_payloads(spark, json, list(cases))] == list(
        cases.values()
    )


def test_json_type_checks_last_value_of_duplicate_keys(spark):
    names = [
        *(name.replace("_a", "A") for name in REQUEST_COLUMNS),
        "UUID",
        "_seal",
        "_corrupt",
    ]
    values = [
        *(
            "null",
            "true",
            "7",
            "-0.0",
            "7.0",
            "1e3",
            "1E-400",
            "1e999",
            "9223372036854775807",
        ),
        *(
            "9223372036854775808",
            "-9223372036854775808",
            "1" * 45,
            "0.1234567890123456789012345",
        ),
        *(
            '""',
            '"7"',
            '"true"',
            '"NaN"',
            '"{}"',
            '"\\""',
            '"\\u00e9\\ud83d\\udc0c\\/"',
        ),
        *("[]", "[7]", '{"a":1,"a":2}', '{"price":"x"}'),
        *("NaN", "Infinity", "07", "+7", ".5", "5.", "'x'", '"\t"'),
    ]
    payloads = []
    for name, value in itertools.product(names, values):
        field = f'"{name}":{value}'.encode()
        payloads += [JSON[:-1] + b"," + field + b"}", b"{" + field + b"," + JSON[1:]]
    assert_matches_reference_decoder(spark, json, from_json, payloads)


def test_json_matches_reference_decoder_on_corrupt_objects(spark):
    originals = [*map(to_json, GOLDEN_REQUESTS), b'{"x":{"y":[1,"}"]},' + JSON[1:]]
    fragments = [
        b"",
        *(bytes([byte]) for byte in b'{}[],:"\\ \n\x00\x0c\xff1e.'),
        b"\xef\xbb\xbf",
    ]
    fragments += [b"/**/", b',"x":1', b"null", b',"_seal":"1"}', b"\\u0075"]
    assert_matches_reference_decoder(
        spark, json, from_json, list(mutate_payloads(originals, fragments, 20_000))
    )


def test_json_exceeding_parser_limits_is_malformed(spark):
    def with_field(name, value):
        return JSON[:-1] + f',"{name}":{value}}}'.encode()

    def make_payloads(depth, num_digits, key_length):
        nested = with_field("x", "[" * depth + "]" * depth)
        return [
            nested,
            with_field("x", "1" * num_digits),
            with_field("x" * key_length, 0),
        ]

    decoded = decode_payloads(
        spark,
        json,
        make_payloads(999, 1_000, 50_000) + make_payloads(1_200, 1_200, 60_000),
    )
    assert [error for error, _ in decoded] == [None] * 3 + ["malformed"] * 3


def test_avro_utf8_validation_matches_python():
    boundary_bytes = b"\x00\x7f\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xec\xed\xf0\xf4\xf5"
    payloads = [
        b"\x08" + bytes(text) + AVRO[2:]
        for text in itertools.product(boundary_bytes, repeat=4)
    ]
    is_valid = (
        avro_batches.decode_batch(pa.array(payloads), []).field("error").is_null()
    )
    assert is_valid.to_pylist() == [
        from_avro(payload) is not None for payload in payloads
    ]


def test_csv_matches_reference_decoder_on_corrupt_records(spark):
    originals = [*map(to_csv, GOLDEN_REQUESTS), '"a","","i","","1","1.5","-2","1e3"']
    fragments = [
        "",
        *'",\r\n\\ \x00#-+.e1d',
        '""',
        "\r\n",
        "NaN",
        "e999",
        "9" * 19,
        "١",
    ]
    assert_matches_reference_decoder(
        spark, csv, from_csv, list(mutate_payloads(originals, fragments, 20_000))
    )


@pytest.mark.parametrize("codec", [avro, json, csv])
def test_long_strings_round_trip_without_truncation(spark, codec):
    # The leading quote also triggers the second parsing pass for the JSON payload.
    request = Request(origin="é" * 1_000_000, user_agent='"a\\,\n' * 200_000)
    assert decode_payloads(spark, codec, encode_requests(spark, codec, [request])) == [
        (None, request)
    ]


def test_csv_export_writes_exact_records(spark, tmp_path):
    export_csv(make_requests_df(spark, GOLDEN_REQUESTS).coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_bytes().decode() == (
        "a,o,1.2.3.4,Chrome,1500000000,1.5,-2.25,10.0\r\n"
        "b,,,,0,0.0,0.0,0.0\r\n"
        "c,é,i,,-1,-89.0,179.0,1.0E-4\r\n"
        'd, o ,i,"x, ""y""",1,0.0,0.0,1.0\r\n'
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = map(
        "".join, itertools.product(["\ufeff", "", *'a ",\n\r\\#\x00\t\x85'], repeat=3)
    )
    requests = [
        Request(t, t, t, t or None, i, price=math.pi / 1e9) for i, t in enumerate(texts)
    ]
    export_csv(make_requests_df(spark, requests), str(tmp_path))
    assert set(collect_tuples(read_csv_export(spark, str(tmp_path)))) == set(requests)

    agents = {}
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            agents.update(
                (int(record[4]), record[3]) for record in standard_csv.reader(lines)
            )
    assert agents == {request.timestamp: request.uuid for request in requests}


def test_csv_export_overwrites_previous_export(spark, tmp_path):
    export_csv(make_requests_df(spark, GOLDEN_REQUESTS), str(tmp_path))
    export_csv(make_requests_df(spark, GOLDEN_REQUESTS[:1]), str(tmp_path))
    assert collect_tuples(read_csv_export(spark, str(tmp_path))) == GOLDEN_REQUESTS[:1]
    assert spark.read.csv(str(tmp_path)).count() == 1
    lines = (
        line
        for part_file in tmp_path.glob("*.csv")
        for line in part_file.read_text().splitlines()
    )
    assert [record[0] for record in standard_csv.reader(lines)] == ["a"]


@pytest.mark.parametrize(("wire_format", "good"), [("avro", AVRO), ("json", JSON)])
def test_unselected_fields_are_still_validated(spark, wire_format, good):
    log_df = make_log_df(
        spark, [message(good), message(good[:-1], partition=3, offset=44)]
    )
    assert collect_tuples(
        decode_valid_messages(log_df, wire_format, ["user_agent"]).select("user_agent")
    ) == [("Chrome",)]
    with pytest.raises(PySparkException, match="partition 3, offset 44"):
        decode_valid_messages(log_df, wire_format, ["user_agent"], strict=True).count()


def test_detects_wire_format(spark):
    decoded_df = decode_any_format(
        make_log_df(spark, map(message, [JSON, AVRO, b"neither", None]))
    )
    assert collect_tuples(decoded_df.select("wire_format", "uuid", "price")) == [
        ("json", "a", 10.0),
        ("avro", "a", 10.0),
        *[(None, None, None)] * 2,
    ]


@pytest.mark.parametrize("wire_format", ["avro", "json"])
def test_encoding_rejects_null_required_field(spark, wire_format):
    with pytest.raises(PySparkException, match="without price"):
        encode_messages(
            make_requests_df(spark, [Request(price=None)]), wire_format
        ).collect()
