"""Licences named or quoted in documents, recognised by their sentences.

Comment signs go and wrapped lines are joined; then the text is cut into sentences. Each sentence is looked up among the known
sentences of licences and notices, which gives a sequence of identifiers, and the rules say which identifiers in a row make
which licence. A single line is looked up too, since notices often stand between lines that don't end.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerlens.sources.tables import read_table

# What a licence is called in notices, in lower case and without punctuation.
NAMES = {
    "MIT": ("mit",),
    "MIT-0": ("mit 0",),
    "Apache-2.0": ("apache 2 0", "apache license version 2 0", "apache license 2 0", "apache version 2 0"),
    "GPL-2.0": ("gpl 2 0", "gplv2", "gnu gpl version 2", "gnu general public license version 2"),
    "GPL-3.0": ("gpl 3 0", "gplv3", "gnu gpl version 3", "gnu general public license version 3"),
    "LGPL-2.0": ("lgpl 2 0", "gnu library general public license version 2"),
    "LGPL-2.1": ("lgpl 2 1", "gnu lesser general public license version 2 1"),
    "LGPL-3.0": ("lgpl 3 0", "gnu lesser general public license version 3"),
    "AGPL-3.0": ("agpl 3 0", "gnu affero general public license version 3"),
    "MPL-2.0": ("mpl 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd"),
    "ISC": ("isc",),
    "CC0-1.0": ("cc0 1 0", "cc0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0"),
}

# Sentences of licence texts, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
                 "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
                 "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
                     "Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                 "conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
}

# Known sentences in which a name or a title is filled in.
OPEN_SENTENCES = {
    "bsd-names": r"neither the name of .+ may be used to endorse or promote products derived from this software without specific prior written "
                 r"permission",
    "CC0-1.0": r"(?:.+ )?waived all copyright and related or neighboring rights to .+",
    "reserved": r"(?:.+ )?all rights reserved",
}

# Licence, and the identifiers that must follow each other (others may stand between). A licence that is named is an identifier
# itself. Longer rules go first, and an identifier serves one rule only.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-grant",)),
    ("all rights reserved", ("reserved",)),
    *((name, (name,)) for name in NAMES),
)

# Every known sentence has one of these words; texts without them need no closer look.
ANY_WORD = r"(?i)licen[cs]e|permission|redistribution|rights|cc0"
_SIGNS = re.compile(r"^[ \t#*/;%-]+")
_ITEM = re.compile(r"\(?\d{1,2}[.)]\s")
_END = re.compile(r"(?<=[.!?])\s+(?=[^\sa-z\d])")
_NOTICE = re.compile(r"(?:spdx license identifier|(?:.{0,80} )?(?:licensed|released|distributed|available|published) under(?: the terms of)?) (.+)")
_GNU = re.compile(r".*under the terms of the (gnu (?:\w+ )?general public license) (?:version ([\d ]+?) )?as published by the free software foundation"
                  r"(?: either)?(?: version (\d(?: \d\b)?))?.*")
_LATER = re.compile(r" (?:only|or later|or newer|or any later version)\b")
_BY_NAME = {spoken: name for name, some in NAMES.items() for spoken in some}


def plain(sentence: str) -> str:
    """Lower-case words without punctuation and without the number of a list item."""
    return re.sub(r"^\d{1,2} (?=\D)", "", " ".join(re.findall(r"[^\W_]+", sentence.lower())))


_BY_SENTENCE = {plain(text): name for name, text in SENTENCES.items()}


def _named(text: str) -> str | None:
    """The licence whose name a text begins with; the longest name counts."""
    words = re.sub("^(?:the|a|an) ", "", text).replace(" international", "").split()
    return next((_BY_NAME[" ".join(words[:n])] for n in range(min(len(words), 9), 0, -1) if " ".join(words[:n]) in _BY_NAME), None)


def identifiers(sentence: str) -> list[str]:
    """What is known of a plain sentence: usually nothing or one identifier, but several for joint licences."""
    if sentence in _BY_SENTENCE:
        return [_BY_SENTENCE[sentence]]
    if gnu := _GNU.fullmatch(sentence):
        found = [_named(f"{gnu[1]} version {(gnu[2] or gnu[3] or '').strip()}")]
    elif notice := _NOTICE.fullmatch(sentence):
        found = [_named(part) for part in re.split(r" (?:or|and) (?:under )?", _LATER.sub("", notice[1]))]
    elif "mozilla public license" in sentence and "subject to the terms of" in sentence:
        found = [_named(sentence.split("subject to the terms of ")[1])]
    elif re.fullmatch(r".* version \d.*\d{4}", sentence):       # the title of a licence, with its date
        found = [_named(sentence)]
    else:
        found = [name for name, pattern in OPEN_SENTENCES.items() if re.fullmatch(pattern, sentence)]
    return list(dict.fromkeys(name for name in found if name))


def _paragraphs(text: str) -> Iterator[list[str]]:
    """Lines that belong together, without comment signs: up to a blank line or the next list item."""
    lines: list[str] = []
    for line in text.splitlines():
        line = _SIGNS.sub("", line).rstrip(" \t*/")
        if lines and (not line or _ITEM.match(line)):
            yield lines
            lines = []
        if line:
            lines.append(line)
    if lines:
        yield lines


def known_sentences(text: str) -> list[tuple[int, str]]:
    """(number of the sentence, identifier) in the order of the text."""
    out, number = [], 0
    for lines in _paragraphs(text):
        whole = " ".join(lines)
        begins = [0, *(m.end() for m in _END.finditer(whole))]
        found = {(i, name) for i, (a, b) in enumerate(zip(begins, [*begins[1:], len(whole)])) for name in identifiers(plain(whole[a:b]))}
        at = 0
        for line in lines if len(lines) > 1 else ():
            for part in _END.split(line):
                i = bisect_right(begins, at + line.find(part)) - 1
                if not any(j == i for j, _ in found):
                    found |= {(i, name) for name in identifiers(plain(part))}
            at += len(line) + 1
        out += [(number + i, name) for i, name in sorted(found)]
        number += len(begins)
    return out


def licences_in(text: str) -> list[tuple[str, int, int, list[str]]]:
    """(licence, first sentence, last sentence, identifiers) of each licence, where it is first met."""
    left, out = known_sentences(text), {}
    for licence, wanted in RULES:
        while True:
            used, at = [], 0
            for name in wanted:
                at = next((i + 1 for i in range(at, len(left)) if left[i][1] == name), None)
                if at is None:
                    break
                used.append(at - 1)
            if len(used) < len(wanted):
                break
            first, last = left[used[0]][0], left[used[-1]][0]
            if licence not in out or first < out[licence][1]:
                out[licence] = (licence, first, last, list(wanted))
            left = [x for i, x in enumerate(left) if i not in used]
    return sorted(out.values(), key=lambda found: found[1:3])


_FOUND = ArrayType(StructType([StructField("licence", StringType()), StructField("first_sentence", IntegerType()), StructField(
    "last_sentence", IntegerType()), StructField("sentence_ids", ArrayType(StringType()))]))


@F.arrow_udf(_FOUND)
def _licences(texts: pa.Array) -> pa.Array:
    rows = [[dict(zip(("licence", "first_sentence", "last_sentence", "sentence_ids"), x)) for x in licences_in(t.as_py())] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("licence", pa.string()), ("first_sentence", pa.int32()), ("last_sentence", pa.int32()),
                                              ("sentence_ids", pa.list_(pa.string()))])))


def licence_findings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, licence, first_sentence, last_sentence, sentence_ids): each licence of each document, where it is first met.

    Sentences count from 0. Documents without a licence, null and empty texts have no row. Equal findings of rows with the
    same key count once. Joint licences ("MIT OR Apache-2.0") give a row each.
    """
    near = docs.where(F.col(text).rlike(ANY_WORD)).select(F.col(key).alias(key), _licences(F.col(text)).alias("found"))
    return near.select(key, F.inline("found")).distinct()


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licence_findings(read_table(spark, data_dir, "documents"))
