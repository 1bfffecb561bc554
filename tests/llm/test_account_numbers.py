"""Account numbers are found whatever follows or precedes them. All numbers are made up or published examples."""

import pytest

from segmint.llm import personal_data


@pytest.mark.parametrize(
    ("before", "number", "after"),
    [
        ("", "DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"),
        ("Pay to ", "DE89 3704 0044 0532 0130 00", " I will"),
        ("REF AB12 ORDER 77 ", "GB82 WEST 1234 5698 7654 32", " 2024"),
        ("", "NO9386011117947", " OK"),
    ],
)
def test_account_numbers_end_where_they_end(before, number, after):
    text = before + number + after
    spans = [s for s in personal_data.find_spans(text) if s["kind"] == "iban"]
    assert [text[s["start"] : s["end"]] for s in spans] == [number]
    assert number not in personal_data.masked(text, personal_data.find_spans(text))
