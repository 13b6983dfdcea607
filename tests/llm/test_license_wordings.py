"""Licences found by wordings that are not in the template table, against exact containment."""

from __future__ import annotations

import re

from areastats.llm import licenses
from areastats.llm.license_texts import FULL_TEXTS, license_wordings

# Made-up sentences and file headers, and the licences they state.
STATED = {
    "This project is licensed under the MIT License - see the LICENSE file.": {"MIT"},
    "The code has been released under the terms of the MIT license.": {"MIT"},
    "You may copy it under the GNU General Public License, version 2, only.": {"GPL-2.0"},
    "This work is licensed under the GNU General Public License, version 3": {"GPL-3.0"},
    "(c) Somebody. This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.": {"GPL-3.0"},
    "This library may be changed under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License, or (at your option) any later version.": {"LGPL-2.1"},
    "Run it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
    "version 3 of the License.": {"AGPL-3.0"},
    "# This file obeys the Apache License, Version 2.0.": {"Apache-2.0"},
    "The driver held a license from the general public office, version 3.": set(),
    "": set(),
}


def contained(text: str) -> set[str]:
    """Licences of which a short text as a whole has four fifths of some template's five-word runs."""

    def runs(t: str) -> set[tuple[str, ...]]:
        words = re.findall(r"[a-z0-9]+", t.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    own = runs(text)
    return {name for name, all_ in license_wordings().items() for t in all_ if len(own & runs(t)) >= 0.8 * len(runs(t))}


def test_wordings_that_are_no_templates(spark):
    texts = list(STATED)
    # A full text with a name filled in, a few words changed and other text around it.
    changed = FULL_TEXTS["MIT"].replace("THE AUTHORS OR COPYRIGHT HOLDERS", "Example Ltd").replace("\n", "\n * ")
    texts.append("word " * 300 + changed + " word" * 300)
    found = licenses.license_mentions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), license_wordings()).collect()
    got = {i: {r["license"] for r in found if r["doc_id"] == i} for i in range(len(texts))}
    assert [got[i] for i in range(len(STATED))] == list(STATED.values())
    assert [got[i] for i in range(len(texts))] == [contained(t) for t in texts]
    assert "MIT" in got[len(STATED)]
    assert len(found) == sum(map(len, got.values()))
