"""Licences are found in the wording that projects use."""

import pytest

from segmint.llm import licences

GPL = """Frobnicate is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
ISC = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = licences.TEMPLATES["BSD-3-Clause"][-1].replace("the copyright holders and contributors", "The Regents of the University and contributors")


@pytest.mark.parametrize(
    ("text", "name", "last"),
    [
        (GPL, "GPL-2.0", "version"), (ISC, "ISC", "SOFTWARE"), (BSD, "BSD-3-Clause", "damage"),
        ("This project is released under the MIT License.", "MIT-short", "License"),
        ("Our data are available under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0", "License"),
    ],
)
def test_usual_wordings(text, name, last):
    found = licences.find_licences(f"Some words before. {text} Other words follow here.", licences.LicenceIndex())
    assert [f["licence"] for f in found] == [name]
    assert f"Some words before. {text}"[: found[0]["end"]].endswith(last) and found[0]["end"] >= len(text) + 17


def test_many_statements_in_one_text():
    text = "Licensed under the MIT License.\n" * 3_000
    found = licences.find_licences(text, licences.LicenceIndex())
    assert len(found) == 3_000
    assert all(a["end"] <= b["start"] for a, b in zip(found, found[1:]))
