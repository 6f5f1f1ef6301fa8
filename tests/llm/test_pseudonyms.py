"""Pseudonyms on made-up personal data and on arbitrary text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roadsense.llm.pseudonyms import pseudonymised


def digits(text):
    return re.sub(r"[^0-9]", "", text)


def test_a_phone_number_is_linked_however_it_is_spaced():
    # Made-up numbers.
    for one, other in (("+44 20 7946 0958", "+442079460958"), ("+1 (415) 555-2671", "+14155552671"),
                       ("+351 21 555 0101", "+351215550101")):
        (a, n), (b, m) = pseudonymised(one, b"k"), pseudonymised(other, b"k")
        assert n == m == 1 and digits(a) == digits(b) != digits(one)
    full, _ = pseudonymised("+1 (415) 555-2671", b"k")
    for text in ("(415) 555-2671", "415-555-2671"):
        new, count = pseudonymised(f"call {text}.", b"k")
        assert count == 1 and "1" + digits(new) == digits(full)


def test_digits_of_other_scripts_stay():
    text = "１２３-４５-６７８９ and +４４ 20 7946 0958, ٤٥٣٩ 1488 0343 6467, 1984-0２-29"
    assert pseudonymised(text, b"k") == (text, 0)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(), st.sampled_from("0123456789-.+() @=:٣２")), max_size=60))
def test_no_text_raises(text):
    new, count = pseudonymised(text, b"k")
    assert len(new) == len(text) and (new == text or count)
