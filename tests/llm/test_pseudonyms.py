"""Pseudonyms keep format and links, and touch nothing else."""

import re

from clickledger.llm.pseudonyms import luhn_digit, permute, pseudonymize, with_pseudonyms

KEY = b"a key made up for the tests"


def change(text: str) -> str:
    return pseudonymize(text, KEY)[0]


def test_every_small_range_is_permuted():
    for size in (1, 2, 7, 10, 100, 1000):
        assert sorted(permute(v, size, KEY, "t") for v in range(size)) == list(range(size))


def test_values_change_within_their_format():
    # Personal data made up for the test.
    cases = {
        "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "233.254.104.120": r"\d+(\.\d+){3}", "1987-03-29": r"\d{4}-\d\d-\d\d", "29.03.1987": r"\d\d\.\d\d\.\d{4}",
        "the.72@mail3.example.com": r"[a-z]{3}\.\d\d@mail3\.example\.com", "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
        'token = "9233a8ecf7c5b09fe5949719b6b82bc4"': r'token = "[0-9a-f]{32}"',
    }
    for value, shape in cases.items():
        new = change(f"so {value}, and")
        assert new != f"so {value}, and" and re.fullmatch(f"so {shape}, and", new), (value, new)
        assert new == change(f"so {value}, and")
    card = re.sub(r"\D", "", change("4111 1111 1111 1111"))
    assert int(card[-1]) == luhn_digit(card[:-1])
    assert re.sub(r"\D", "", change("4111111111111111")) == card
    assert change(change("GB82WEST12345698765432")) != change("GB82WEST12345698765432")


def test_neighbours_do_not_hide_a_value():
    # Personal data made up for the test.
    card, iban = "4111 1111 1111 1111", "AT611904300234573201"
    for value, texts in {
        card: ("{} 12/27", "{} 123", "12 {}", "7 1500 {} 12/27 123", "NR12 {}", "2015-02-31 {}"),
        "4111111111111111": ("{} 12/27", "12 {}", "1234 {} 5"), "411111 1111 111111": ("{} 12/27", "12 {}"), "3782 822463 10005": ("{} 12/27",),
        iban: ("{} BIC ", "{} BANK AUSTRIA", "AB12 CDEF GHIJ {}", "{} 1234"), "2024-03-05": ("{}T10:00", "{}T10:00:00Z", "{}t10"),
    }.items():
        for text in texts:
            assert pseudonymize(text.format(value), KEY) == (text.format(change(value)), 1), text.format(value)
    assert change(f"{card} {card}") == f"{change(card)} {change(card)}"


def test_one_phone_number_keeps_one_pseudonym():
    # Phone numbers made up for the test.
    for same in (["+49 170 1234567", "+491701234567", "+49 (170) 123-4567"], ["+353 86 123 4567", "+353861234567"], ["+1 212 555 0123", "+12125550123"]):
        new = [re.sub(r"[^+\d]", "", change(f"call {number} now")) for number in same]
        assert len(set(new)) == 1 and new[0] != re.sub(r"[^+\d]", "", same[0]) and new[0][:2] == same[0][:2], new


def test_other_text_is_left_alone():
    for text in ("", "version 3.0.1", "4111 1111 1111 1112", "999.1.1.1", "2015-02-31", "in 2014 we sold 1000 2000 3000", "CC BY-NC 4.0.", "time: 10:30"):
        assert pseudonymize(text, KEY) == (text, 0)


def test_rows_and_other_columns_stay(spark):
    rows = [(1, None, 5), (2, "", 6), (2, "", 6), (None, "mail a.b1@example.com " * 3000, None)]
    out = with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string, n long"), KEY)
    got = out.collect()
    assert out.columns == ["doc_id", "text", "n"] and len(got) == 4
    assert sorted((r.doc_id or 0, r.text is None, r.n) for r in got if r.n) == [(1, True, 5), (2, False, 6), (2, False, 6)]
    long = next(r.text for r in got if r.n is None)
    assert len(long) == len(rows[3][1]) and len(set(long.split("mail "))) == 2 and "a.b1@" not in long
    assert with_pseudonyms(out.limit(0), KEY).count() == 0
