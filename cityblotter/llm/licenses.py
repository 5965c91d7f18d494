"""Licence detection by ordered signature rules.

Every licence family has a name pattern; four kinds of signature are made from it, in the order of how much they prove:
an identifier tag, the licence's web address, a grant ("licensed under the ..."), and the bare name with "licence".
Short names that need no such word, the licences' own addresses and sentences of their texts have rules of their own.
A rule is tried only on texts that hold all words of one of its alternatives. Of two detections the one whose place lies
inside that of an equally good or better one is dropped, so "GNU Lesser General Public License" is not also a "General
Public License".
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import lower_ascii, text_chunks, words

GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
EDGE = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"
NO_WORD = np.ones(256, bool)
NO_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False

#: Phrases that name a licence by themselves, word by word.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label | name, words separated by anything but letters and digits | identifier in tags and addresses
FAMILIES = """
mit | (?:mit|expat) | mit
apache-2 | apache(?: software)?(?: license)?(?: version)? 2(?: 0)? | apache-2\\.0
apache-1.1 | apache(?: software)?(?: license)?(?: version)? 1 1 | apache-1\\.1
agpl-3 | (?:gnu )?affero general public(?: license)?(?: version)? 3 | agpl-3\\.0
agpl | (?:gnu )?affero general public | agpl
lgpl-3 | (?:gnu )?lesser general public(?: license)?(?: version)? 3 | lgpl-3\\.0
lgpl-2.1 | (?:gnu )?lesser general public(?: license)?(?: version)? 2 1 | lgpl-2\\.1
lgpl-2 | (?:gnu )?library general public(?: license)?(?: version)? 2 | lgpl-2\\.0
lgpl | (?:gnu )?lesser general public | lgpl
gpl-3 | (?:gnu )?general public(?: license)?(?: version)? 3 | gpl-3\\.0
gpl-2 | (?:gnu )?general public(?: license)?(?: version)? 2 | gpl-2\\.0
gpl | (?:gnu )?general public | gpl
gfdl | (?:gnu )?free documentation | gfdl
bsd-2 | (?:simplified bsd|bsd 2 clause|2 clause bsd) | bsd-2-clause
bsd-3 | (?:modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd) | bsd-3-clause
bsd-4 | (?:original bsd|bsd 4 clause|4 clause bsd) | bsd-4-clause
bsd-0 | (?:zero clause bsd|bsd zero clause|0bsd) | 0bsd
bsd | bsd | bsd
isc | isc | isc
mpl-2 | mozilla public(?: license)?(?: version)? 2(?: 0)? | mpl-2\\.0
mpl-1.1 | mozilla public(?: license)?(?: version)? 1 1 | mpl-1\\.1
mpl | mozilla public | mpl
epl-2 | eclipse public(?: license)?(?: version)? 2(?: 0)? | epl-2\\.0
epl-1 | eclipse public | epl-1\\.0
cddl | common development and distribution | cddl-1\\.[01]
cpl | common public | cpl-1\\.0
eupl | european union public | eupl-1\\.[012]
bsl-1 | boost software | bsl-1\\.0
busl | business source | busl-1\\.1
sspl | server side public | sspl-1\\.0
elastic-2 | elastic(?: license)? 2(?: 0)? | elastic-2\\.0
artistic-2 | artistic(?: license)? 2(?: 0)? | artistic-2\\.0
artistic | artistic | artistic-1\\.0
zlib | (?:zlib|zlib libpng) | zlib
libpng | libpng | libpng
unlicense | unlicense | unlicense
wtfpl | do what the f[a-z]* you want to public | wtfpl
postgresql | postgresql | postgresql
python-2 | (?:python software foundation|psf)(?: license)?(?: version)?(?: 2)? | python-2\\.0
php-3 | php(?: license)?(?: version)? 3(?: 01)? | php-3\\.01?
ruby | ruby | ruby
openssl | openssl | openssl
ofl | (?:sil )?open font | ofl-1\\.1
odbl | (?:open data commons )?open database | odbl-1\\.0
odc-by | open data commons attribution | odc-by-1\\.0
pddl | open data commons public domain dedication and | pddl-1\\.0
ms-pl | microsoft public | ms-pl
ms-rl | microsoft reciprocal | ms-rl
osl-3 | open software(?: license)?(?: version)? 3(?: 0)? | osl-3\\.0
afl-3 | academic free | afl-3\\.0
ecl-2 | educational community | ecl-2\\.0
ncsa | (?:university of illinois )?(?:open source )?ncsa(?: open source)? | ncsa
upl | universal permissive | upl-1\\.0
mulan-2 | mulan(?: permissive software)? | mulanpsl-2\\.0
cecill | cecill(?: free software)? | cecill-2\\.[01]
beerware | (?:beerware|beer ware) | beerware
cc0 | cc0(?: 1 0)?(?: universal)? | cc0-1\\.0
cc-by-nc-nd | (?:cc|creative commons) by nc nd(?: \\d \\d)? | cc-by-nc-nd-[1-4]\\.\\d
cc-by-nc-sa | (?:cc|creative commons) by nc sa(?: \\d \\d)? | cc-by-nc-sa-[1-4]\\.\\d
cc-by-nc | (?:cc|creative commons) by nc(?: \\d \\d)? | cc-by-nc-[1-4]\\.\\d
cc-by-nd | (?:cc|creative commons) by nd(?: \\d \\d)? | cc-by-nd-[1-4]\\.\\d
cc-by-sa | (?:cc|creative commons) by sa(?: \\d \\d)? | cc-by-sa-[1-4]\\.\\d
cc-by | (?:cc|creative commons) by(?: \\d \\d)? | cc-by-[1-4]\\.\\d
"""
#: label | short or full name that tells the licence without the word "license"
SHORT_NAMES = """
agpl-3 | (?:gnu )?(?:agplv?3|agpl(?: version| v)? v?3)(?: 0)?
agpl | (?:gnu )?agpl
lgpl-3 | (?:gnu )?(?:lgplv?3|lgpl(?: version| v)? v?3)(?: 0)?
lgpl-2.1 | (?:gnu )?(?:lgplv?2 1|lgpl(?: version| v)? v?2 1)
lgpl-2 | (?:gnu )?(?:lgplv?2|lgpl(?: version| v)? v?2)(?: 0)?
lgpl | (?:gnu )?lgpl
gpl-3 | (?:gnu )?(?:gplv?3|gpl(?: version| v)? v?3)(?: 0)?
gpl-2 | (?:gnu )?(?:gplv?2|gpl(?: version| v)? v?2)(?: 0)?
gpl-1 | (?:gnu )?(?:gplv?1|gpl(?: version| v)? v?1)(?: 0)?
gpl | (?:gnu )?gpl
gfdl | (?:gnu fdl|gfdl)
apache-2 | (?:apache(?: version| v)? v?2 0|asl 2 0|apachev2)
bsd-2 | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd license)
bsd-3 | (?:bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4 | (?:bsd 4 clause|4 clause bsd|four clause bsd)
mpl-2 | (?:mplv?2|mpl(?: version| v)? v?2)(?: 0)?
mpl-1.1 | mpl(?: version| v)? v?1 1
epl-2 | epl(?: version| v)? v?2(?: 0)?
epl-1 | epl(?: version| v)? v?1(?: 0)?
cddl | cddl
wtfpl | wtfpl
cc0 | creative commons (?:zero|cc0)
"""
#: label | address of the licence at those who wrote it
ADDRESSES = """
agpl-3 | gnu org licenses agpl(?: 3 0)?
lgpl-3 | gnu org licenses lgpl 3 0
lgpl-2.1 | gnu org licenses(?: old licenses)? lgpl 2 1
lgpl-2 | gnu org licenses(?: old licenses)? lgpl 2 0
lgpl | gnu org (?:licenses|copyleft) (?:lgpl|lesser)
gpl-3 | gnu org licenses gpl 3 0
gpl-2 | gnu org licenses(?: old licenses)? gpl 2 0
gpl-1 | gnu org licenses(?: old licenses)? gpl 1 0
gpl | gnu org (?:licenses|copyleft) gpl
gfdl | gnu org (?:licenses|copyleft) fdl(?: 1 \\d)?
apache-2 | apache org licenses license 2 0
apache-1.1 | apache org licenses license 1 1
mpl-2 | mozilla org (?:en us )?mpl 2 0
mpl-1.1 | mozilla org (?:en us )?mpl (?:mpl )?1 1
epl-2 | eclipse org (?:legal epl 2 0|org documents epl 2 0)
epl-1 | eclipse org (?:legal epl v10|org documents epl v10|org documents epl 1 0)
bsl-1 | boost org license 1 0
unlicense | unlicense org
wtfpl | wtfpl net
ofl | (?:scripts sil org ofl|openfontlicense org)
odbl | opendatacommons org licenses (?:odbl|dbcl)
odc-by | opendatacommons org licenses by
pddl | opendatacommons org licenses pddl
php-3 | php net license 3(?: 01?)?
cc0 | creativecommons org publicdomain zero(?: 1 0)?
cc-by-nc-nd | creativecommons org licenses by (?:nc nd|nd nc)(?: \\d \\d)?
cc-by-nc-sa | creativecommons org licenses by nc sa(?: \\d \\d)?
cc-by-nc | creativecommons org licenses by nc(?: \\d \\d)?
cc-by-nd | creativecommons org licenses by nd(?: \\d \\d)?
cc-by-sa | creativecommons org licenses by sa(?: \\d \\d)?
cc-by | creativecommons org licenses by(?: \\d \\d)?
"""
#: label | words of the licence's text; "~" is a stretch of any other text. Longer ones win over what they contain.
SENTENCES = """
mit | permission is hereby granted free of charge
ncsa | permission is hereby granted free of charge ~ to deal with the software without restriction
bsl-1 | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl | permission is hereby granted free of charge to any person obtaining a copy of the font software
bsd | redistribution and use in source and binary forms
bsd-2 | redistribution and use in source and binary forms ~ provided with the distribution(?: \\d)? this software is provided
bsd-3 | redistribution and use in source and binary forms ~ may be used to endorse or promote products derived from
bsd-4 | redistribution and use in source and binary forms ~ all advertising materials mentioning ~ to endorse or promote products derived from
apache-1.1 | redistribution and use in source and binary forms ~ includes software developed by the apache ~ to endorse or promote products derived from
openssl | redistribution and use in source and binary forms ~ software developed by the openssl project ~ to endorse or promote products derived from
isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
bsd-0 | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
apache-2 | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
agpl-3 | affero general public license as published by the free software foundation either version 3
lgpl-3 | lesser general public license as published by the free software foundation either version 3
lgpl-2.1 | lesser general public license as published by the free software foundation either version 2 1
lgpl-2 | library general public license as published by the free software foundation either version 2
gpl-3 | general public license as published by the free software foundation(?: either)? version 3
gpl-2 | general public license as published by the free software foundation(?: either)? version 2
zlib | in no event will the authors be held liable for any damages arising from the use of this software
unlicense | this is free and unencumbered software released into the public domain
wtfpl | you just do what the f[a-z]* you want to
beerware | if we meet some day and you think this stuff is worth it you can buy me a beer
artistic | the intent of this document is to state the conditions under which a package may be copied
cc0 | to the extent possible under law ~ waived all copyright and related or neighboring rights
"""
#: The parts of a Creative Commons licence's full name.
COMMONS = {"by": "attribution", "nc": " non(?: )?commercial", "sa": " share(?: )?alike",
           "nd": " no(?: )?(?:derivs|derivatives|derivative works)"}
#: What " ~ " in a sentence stands for: sentences further apart than this aren't taken for one licence text.
STRETCH = rb"[\x00-\xff]{0,2000}?"
#: Words that many texts or many rules hold, so that they tell little.
COMMON = frozenset(b"licen license licenses general public version software identifier terms source under the org".split())
TAG = 4, r"spdx license identifier %s", 1.0
ADDRESS = 3, r"(?:opensource org licenses?|spdx org licenses|choosealicense com licenses) %s", 0.95
OWN_ADDRESS = 3, "%s", 0.95
SENTENCE = 3, "%s", 0.95
GRANT = 2, r"(?:under|subject to|governed by|covered by)(?: the)?(?: terms of)?(?: the)? %s", 0.9
NAME = 1, r"%s", 0.7


def _as_regex(pattern: bytes) -> re.Pattern:
    return re.compile(EDGE[0] + pattern.replace(b" ~ ", EDGE[1] + STRETCH + EDGE[0]).replace(b" ", GAP) + EDGE[1])


def needed_words(pattern: str) -> list[list[bytes]]:
    """For each alternative of a pattern the words that every match of it holds, the most telling first."""
    found, todo = [], [pattern]
    while todo:
        text = todo.pop()
        if group := re.search(r"\(\?:([^()]*)\)(\??)", text):
            todo += [text[:group.start()] + part + text[group.end():] for part in ([" "] if group[2] else group[1].split("|"))]
        else:
            plain = re.sub(r"\[[^]]*\][*+]?|\\d|.\?|~", " ", text)
            found.append(sorted({w.encode() for w in plain.split()}, key=lambda w: (w in COMMON, -len(w), w)))
    return found


def signature_rules() -> list[tuple[int, str, re.Pattern, float, list[list[bytes]]]]:
    """(priority, label, pattern, certainty, needed words), the most telling rules first; patterns expect lower case."""
    rules = []

    def add(label: str, own: str, *forms: tuple[int, str, float]) -> None:
        for priority, form, certainty in forms:
            pattern = form.replace("%s", own)
            rules.append((priority, label, _as_regex(pattern.encode()), certainty, needed_words(pattern)))

    for line in FAMILIES.strip().splitlines():
        label, name, tag = (part.strip() for part in line.split(" | "))
        name = name.replace("(?: version)? ", "(?: version| v)? v?")
        tag = tag.replace("\\.", " ").replace("-", " ").replace("[1 4] \\d", "[1-4] \\d")
        # The word "license" stands inside the name, before a version, or after it.
        within = name.replace("(?: license)?", " licen[cs]e")
        full = f"{name.replace('(?: license)?', '')} licen[cs]e"
        add(label, tag, TAG, ADDRESS)
        add(label, name if label.startswith("cc") else full if within == name else f"(?:{within}|{full})", GRANT, NAME)
    for table, forms in ((SHORT_NAMES, (GRANT, NAME)), (ADDRESSES, (OWN_ADDRESS,)), (SENTENCES, (SENTENCE,))):
        for line in table.strip().splitlines():
            add(*line.split(" | "), *forms)
    for label in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        name = "".join(COMMONS[part] for part in label.split("-"))
        add(f"cc-{label}", f"(?:(?:creative commons|cc) {name}(?: \\d \\d)?|{name} \\d \\d (?:international|unported|generic))", GRANT, NAME)
    return sorted(rules, key=lambda r: -r[0])


def by_word(needed: list[list[list[bytes]]]) -> dict[bytes, list[tuple[int, list[bytes]]]]:
    """The rules to think of when a text holds a word, each with the other words that it needs."""
    out: dict[bytes, list[tuple[int, list[bytes]]]] = {}
    for rule, alternatives in enumerate(needed):
        for first, *others in alternatives:
            out.setdefault(first, []).append((rule, others))
    return out


def possible(text: bytes, index: dict[bytes, list[tuple[int, list[bytes]]]]) -> list[int]:
    """Rules of which the text holds all words of an alternative; no other rule can match."""
    return sorted({rule for word, rules in index.items() if word in text
                   for rule, others in rules if all(other in text for other in others)})


def detect(text: bytes, rules: list) -> list[tuple[int, int, str, float]]:
    """(start, end, label, certainty) of the signatures in a lower-case text, without those inside better ones."""
    found = [(-priority, m.start() - m.end(), m.start(), m.end(), label, certainty)
             for priority, label, pattern, certainty, _ in rules for m in pattern.finditer(text)]
    kept: list[tuple[int, int, str, float]] = []
    # Kept signatures that lie in no other one: their starts ascend, and so do their ends.
    starts: list[int] = []
    ends: list[int] = []
    for _, _, start, end, label, certainty in sorted(found, key=lambda x: x[:4]):
        after = bisect_right(starts, start)
        if after and ends[after - 1] >= end:
            continue
        kept.append((start, end, label, certainty))
        first = after - (after > 0 and starts[after - 1] == start)
        last = bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return kept


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = signature_rules()
    phrases = [(_as_regex(p.encode()), label) for p, label in PHRASES.items()]
    index = by_word([r[-1] for r in rules] + [needed_words(p) for p in PHRASES])
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            data = lower_ascii(data)
            start, _, at = words(data, offsets, NO_WORD)
            n, rows = len(offsets) - 1, []
            raw, cut = data.tobytes(), offsets.tolist()
            for i in range(n):
                text = raw[cut[i]:cut[i + 1]]
                tried = possible(text, index)
                if not tried:
                    rows.append((0, None, None, "", "", 0.0))
                    continue
                base = [(m.start(), phrases[k - len(rules)][1]) for k in tried if k >= len(rules)
                        for m in phrases[k - len(rules)][0].finditer(text)]
                found = detect(text, [rules[k] for k in tried if k < len(rules)])
                place = (np.searchsorted(start, cut[i] + np.array([b[0] for b in base])) - at[i]).tolist() if base else [None]
                labels = {b[1] for b in base}
                rows.append((len(base), min(place), max(place), ",".join(sorted(labels)),
                             ",".join(sorted(labels | {f[2] for f in found})),
                             max([1.0 * bool(base) * 0.9, *(f[3] for f in found)])))
            columns = list(zip(*rows))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.array(np.diff(at)), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named in each text.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. Returns per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_base`` (places of the phrases in ``PHRASES``), ``first_word`` and ``last_word`` (their smallest and
    largest word position, NULL without any), ``base_labels``, ``labels`` (with those of all signature rules; both distinct,
    sorted and joined by commas, empty if none; two sentences tell a licence together if at most 2,000 bytes lie between them) and ``score``, the certainty of the best detection from 0 to 1. NULL texts
    count as empty. Repeated rows give repeated results; other columns are ignored.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
               "score double")
