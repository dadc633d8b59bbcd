"""All personal data and secrets in this module are synthetic test data."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address, IPv6Address

import pytest
from pyspark.sql import functions as F

from haulkpi.llm.pseudonyms import feistel, pseudonymize
from tests.llm.corpus import documents, prose
from tests.llm.frames import frame

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "social_security_number",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "2001:db8::8a2e:7": "ipv6_address",
    "2001:0DB8:0:0:0:0:8A2E:0007": "ipv6_address",
    "00:00:5e:00:53:af": "hardware_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "February 29, 2024": "date",
    "jane.doe34@mail7.example.com": "email",
    "Jane.Doe34@MAIL7.example.com": "email",
    "éèçê@example.org": "email",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"': "access_key",
}
HEXADECIMAL_KINDS = ("ipv6_address", "hardware_address", "access_key")
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-12-3456",
    "192.0.2.256",
    "1.2.3.4.5",
    "2001:db8:1:2:3::4:5:6",
    "std::vector at 12:30:45, in words[1::2]",
    "2023-02-29",
    "0.4111111111111111",
    "Licensed under CC BY-NC 4.0, version 3, in 1999 @ noon",
]


def pseudonymise_texts(spark, texts, secret="test secret"):
    rows = pseudonymize(documents(spark, texts), secret).collect()
    return {texts[row.doc_id]: row for row in rows}


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return pseudonymise_texts(spark, [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS])


def digits(text):
    return re.sub(r"\D", "", text)


def test_feistel_network_permutes_entire_domain(spark):
    id_col = F.col("id")
    digit_array = F.array(id_col % 3, F.floor(id_col / 3) % 10, F.floor(id_col / 30))
    permuted = feistel("key", digit_array, F.lit([3, 10, 7]), F.lit(""))
    pairs = spark.range(210).select(digit_array, permuted).collect()
    assert sorted(target for _, target in pairs) == sorted(
        source for source, _ in pairs
    )
    assert sum(source == target for source, target in pairs) < 8


def test_iban_match_excludes_trailing_text(spark):
    ibans = ["BE68 5390 0754 7034", "ES9121000418450200051332"]
    texts = [f"{ibans[0]} BIC {ibans[1]} EUR 100", f"{ibans[1]} 4111 1111 1111 1111"]
    results = pseudonymise_texts(spark, [*ibans, *texts])
    assert (
        results[texts[0]].text
        == f"{results[ibans[0]].text} BIC {results[ibans[1]].text} EUR 100"
    )
    assert [results[text].replaced for text in texts] == [
        ["iban", "iban"],
        ["iban", "card"],
    ]


def test_detects_cards_adjacent_to_other_numbers(spark, pseudonyms):
    card, day = "4111 1111 1111 1111", "2024-02-29"
    templates = [
        "2024 {0}",
        "2023 2024 {0} 1226",
        "{0} {0}",
        "{0} 2024 {0}",
        "{0} {1}",
        "{0} " * 40,
    ]
    results = pseudonymise_texts(
        spark, [template.format(card, day) for template in templates]
    )
    assert [results[template.format(card, day)].text for template in templates] == [
        template.format(pseudonyms[card].text, pseudonyms[day].text)
        for template in templates
    ]


def test_replaces_only_valid_identifiers(pseudonyms):
    assert {value: pseudonyms[value].replaced for value in VALID_IDENTIFIERS} == {
        value: [kind] for value, kind in VALID_IDENTIFIERS.items()
    }
    assert all(pseudonyms[value].text != value for value in VALID_IDENTIFIERS)
    assert [
        (pseudonyms[value].text, pseudonyms[value].replaced)
        for value in INVALID_IDENTIFIERS
    ] == [(value, []) for value in INVALID_IDENTIFIERS]


def test_pseudonyms_preserve_format(pseudonyms):
    def classify_chars(text):
        return [(c.isdigit(), c.isupper(), c.isalnum() or c) for c in text]

    for value, kind in VALID_IDENTIFIERS.items():
        if kind in HEXADECIMAL_KINDS:
            hex_pattern = re.sub("(?i)[0-9a-f]", "(?i:[0-9a-f])", value)
            assert re.fullmatch(hex_pattern, pseudonyms[value].text)
        elif not value.startswith("February"):
            assert classify_chars(pseudonyms[value].text) == classify_chars(value)
    assert re.fullmatch(
        'token = "[0-9a-f]{40}"', pseudonyms[[*VALID_IDENTIFIERS][-1]].text
    )


def test_pseudonyms_are_valid_identifiers(pseudonyms):
    by_kind = defaultdict(list)
    for value, kind in VALID_IDENTIFIERS.items():
        by_kind[kind].append(pseudonyms[value].text)
    for card in by_kind["card"]:
        indexed_digits = enumerate(map(int, reversed(digits(card))))
        assert (
            sum(sum(divmod(digit << i % 2, 10)) for i, digit in indexed_digits) % 10
            == 0
        )
    for iban in by_kind["iban"]:
        rearranged = (iban[4:] + iban[:4]).replace(" ", "")
        assert (
            int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1
        )
    assert IPv4Address(by_kind["ip_address"][0])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    results = {value: row.text for value, row in pseudonyms.items()}
    assert results["4111111111111111"] == digits(results["4111 1111 1111 1111"])
    assert digits(results["+1 (017) 555-7713"]) == "1" + digits(results["017-555-7713"])
    assert (
        results["Jane.Doe34@MAIL7.example.com"].lower()
        == results["jane.doe34@mail7.example.com"]
    )
    assert IPv6Address(results["2001:db8::8a2e:7"]) == IPv6Address(
        results["2001:0DB8:0:0:0:0:8A2E:0007"]
    )
    day = datetime.fromisoformat(results["2024-02-29"])
    assert datetime.strptime(results["29.02.2024"], "%d.%m.%Y") == day
    assert datetime.strptime(results["February 29, 2024"], "%B %d, %Y") == day


def test_detects_adjacent_identifiers_at_end_of_long_text(spark, pseudonyms):
    filler = prose(1, 60_000)
    text = " ".join(
        [
            filler,
            *(f"{value}, or" for value in VALID_IDENTIFIERS),
            "192.0.2.17 4111111111111111.",
        ]
    )
    expected = [
        filler,
        *(f"{pseudonyms[value].text}, or" for value in VALID_IDENTIFIERS),
    ]
    expected += [
        pseudonyms["192.0.2.17"].text,
        pseudonyms["4111111111111111"].text + ".",
    ]
    assert pseudonymise_texts(spark, [text])[text].text == " ".join(expected)


def test_date_pseudonyms_are_unique_and_depend_on_secret(spark, pseudonyms):
    days = [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(400)]
    days += ["1900-01-01", "2099-12-31"]
    results = pseudonymise_texts(spark, days, secret="another secret")
    assert len({date.fromisoformat(row.text) for row in results.values()}) == len(days)
    assert all("1900" <= row.text < "2100" for row in results.values())
    assert results["2024-02-29"].text != pseudonyms["2024-02-29"].text


def test_handles_edge_case_rows_and_column_name_collisions(spark, pseudonyms):
    rows = [
        (None, None, 1, 2),
        (1, "", 1, 2),
        (2, "192.0.2.17", 1, None),
        (2, "192.0.2.17", 1, 3),
    ]
    docs_df = frame(spark, rows, "doc_id bigint, text string, Replaced int, `a.b` int")
    result_df = pseudonymize(docs_df, "test secret")
    address = pseudonyms["192.0.2.17"].text
    assert result_df.columns == ["doc_id", "a.b", "text", "replaced"]
    assert [tuple(row) for row in result_df.collect()] == [
        (None, 2, None, []),
        (1, 2, "", []),
        (2, None, address, ["ip_address"]),
        (2, 3, address, ["ip_address"]),
    ]
    assert pseudonymize(docs_df.limit(0), "test secret").collect() == []
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")
