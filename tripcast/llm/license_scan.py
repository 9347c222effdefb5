"""License detection by an ordered table of signature rules.

Texts are reduced to lower-case words, so rules need not care for punctuation or line breaks.
Rules know licenses by sentences of their own texts, by the notices that name them, by SPDX
identifier lines and by their names. A rule only runs on texts that hold one of its keywords, which
are words or phrases that its license alone has. Overlapping detections are resolved by priority:
one that lies within another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.rows import read_documents, text_or_empty

# Phrases that always give their label, wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, keywords of which a text must hold one, and the license's name as a pattern over words
LICENSES = [
    ("mit-0", ("mit no attribution", "mit 0"), r"mit (?:no attribution|0)"),
    ("apache-1.1", ("apache",), r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", ("apache",), r"apache(?: software)?(?: license)?(?: version| v)? ?(?:v)?2(?: 0)?"),
    ("bsd", ("bsd",), r"bsd"),
    ("bsd-2-clause", ("bsd", "freebsd"), r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", ("bsd",), r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", ("bsd",), r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", ("0bsd", "zero clause"), r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("gfdl-1.3", ("free documentation license", "gfdl"), r"(?:gnu )?(?:free documentation license|gfdl)(?: version)? 1 3"),
    ("mpl-1.1", ("mozilla public", "mpl"), r"(?:mozilla public license|mpl)(?: version| v)? 1 1"),
    ("mpl-2.0", ("mozilla public", "mpl"), r"(?:mozilla public license|mpl)(?: version| v)? 2(?: 0)?"),
    ("epl-1.0", ("eclipse public", "epl"), r"(?:eclipse public license|epl)(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", ("eclipse public", "epl"), r"(?:eclipse public license|epl)(?: version| v)? 2(?: 0)?"),
    ("eupl-1.2", ("european union public", "eupl"), r"(?:european union public licen[cs]e|eupl)(?: version| v)? ?1 2"),
    ("cddl-1.0", ("common development and distribution", "cddl"),
     r"(?:common development and distribution license|cddl)(?: version)? 1(?: 0)?"),
    ("cpl-1.0", ("common public license",), r"common public license(?: version)? 1(?: 0)?"),
    ("artistic-1.0", ("artistic",), r"artistic(?: license)? 1(?: 0)?"),
    ("artistic-2.0", ("artistic",), r"artistic(?: license)? 2(?: 0)?"),
    ("bsl-1.0", ("boost software", "bsl"), r"(?:boost software(?: license)?|bsl)(?: version)? 1(?: 0)?"),
    ("busl-1.1", ("business source", "busl"), r"(?:business source(?: license)?|busl)(?: version)? 1 1"),
    ("unlicense", ("unlicense",), r"(?:the )?unlicense"),
    ("wtfpl", ("wtfpl",), r"wtfpl"),
    ("python-2.0", ("psf", "python software foundation"),
     r"(?:psf|python software foundation)(?: license)?(?: version)? 2(?: 0)?"),
    ("ofl-1.1", ("open font", "ofl"), r"(?:sil )?(?:open font(?: license)?|ofl)(?: version)? 1 1"),
    ("odbl-1.0", ("open database", "odbl"), r"(?:open database(?: license)?|odbl)(?: v)? ?1(?: 0)?"),
    ("ms-pl", ("microsoft public", "ms pl"), r"(?:microsoft public|ms pl)"),
    ("sspl-1.0", ("server side public", "sspl"), r"(?:server side public license|sspl)(?: version| v)? ?1(?: 0)?"),
    ("cc0-1.0", ("cc0", "cc 0", "creative commons zero"), r"(?:cc ?0|creative commons zero)(?: v?1 0)?(?: universal)?"),
]
# Licenses named like a product or an institute: only words such as "licensed" or "license" beside
# the name make it a license.
SHARED_NAMES = [
    ("mit", ("mit",), r"mit"),
    ("x11", ("x11",), r"x11"),
    ("isc", ("isc",), r"isc"),
    ("zlib", ("zlib",), r"zlib"),
    ("libpng", ("libpng",), r"libpng"),
    ("postgresql", ("postgresql",), r"postgresql"),
    ("ncsa", ("ncsa",), r"(?:university of illinois )?ncsa(?: open source)?"),
    ("python-2.0", ("python",), r"python(?: license)?(?: version)? 2(?: 0)?"),
    ("php-3.01", ("php",), r"php(?: license)?(?: version)? 3 01"),
    ("elastic-2.0", ("elastic",), r"elastic(?: license)?(?: version)? 2(?: 0)?"),
]
# The GNU licenses: keywords, name and versions.
GNU = {"gpl": (("general public license", "gpl"), "(?:general public license|gpl)", ("1.0", "2.0", "3.0")),
       "lgpl": (("lesser general public", "library general public", "lgpl"),
                "(?:(?:lesser|library) general public license|lgpl)", ("2.0", "2.1", "3.0")),
       "agpl": (("affero general public", "agpl"), "(?:affero general public license|agpl)", ("3.0",))}
GNU_VERSIONS = [(f"{short}-{version}", keywords, name, version.removesuffix(".0").replace(".", " "))
                for short, (keywords, name, versions) in GNU.items() for version in versions]
LICENSES += [(label, keywords, rf"(?:gnu )?{name}(?: version| v)? ?v?{version}(?: 0)?")
             for label, keywords, name, version in GNU_VERSIONS]
# The Creative Commons licenses: every set of conditions in every version.
CONDITIONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nc": "attribution non ?commercial",
              "by-nd": "attribution no ?deriv(?:ative)?s", "by-nc-sa": "attribution non ?commercial share ?alike",
              "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
LICENSES += [(f"cc-{short}-{version}", ("cc by", "creative commons"),
              rf"(?:cc {short.replace('-', ' ')}|creative commons {long}) {version.replace('.', ' ')}")
             for short, long in CONDITIONS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]

# Sentences of the licenses' own texts. Each starts with its keyword; "..." stands for up to 150 words.
# Where two fit the same words, the first one counts.
BSD_TERMS = "redistribution and use in source and binary forms with or without modification are permitted provided that"
MIT_TERMS = "permission is hereby granted free of charge to any person obtaining a copy of this software"
NO_ENDORSEMENT = "(?:neither the names? of|may not be used to endorse)"
BODIES = [
    ("mit", MIT_TERMS, "... subject to the following conditions"),
    ("mit-0", MIT_TERMS, "... furnished to do so the software is provided"),
    ("x11", MIT_TERMS, "... subject to the following conditions ... the name of the x consortium"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy", ""),
    ("isc", "permission to use copy modify and", "(?: or)? distribute this software for any purpose with or without fee is "
                                               "hereby granted provided that"),
    ("0bsd", "permission to use copy modify and", "(?: or)? distribute this software for any purpose with or without fee is "
                                                "hereby granted the software is provided"),
    ("postgresql", "permission to use copy modify and", " distribute this software and its documentation for any purpose "
                                                      "without fee and without a written agreement is hereby granted"),
    ("bsd-2-clause", BSD_TERMS, " the following conditions are met"),
    ("bsd-4-clause", BSD_TERMS, " the following conditions are met ... all advertising materials mentioning features ... "
                                + NO_ENDORSEMENT),
    ("bsd-3-clause", BSD_TERMS, f" the following conditions are met ... {NO_ENDORSEMENT}"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
     " permission is granted to anyone to use this software for any purpose"),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
    ("apache-2.0", "apache license version 2 0 january 2004", ""),
    ("mpl-2.0", "mozilla public license version 2 0", ""),
    ("epl-2.0", "eclipse public license v 2 0", ""),
]

GRANT = ("(?:(?:licensed|released|distributed|available|published|provided)(?: to you)? under|subject to)"
         "(?: the)?(?: terms of)?(?: an?| the)?")
# Form and priority and confidence: an identifier line outweighs a grant, and a grant a mere name.
NAMED = [("(?:licen[cs]e|licensed) {name}", 1, 0.8), ("{name} licen[cs]e", 1, 0.8)]
FORMS = [(GRANT + " {name}(?: licen[cs]e)?", 2, 0.95), *NAMED]
SHARED_NAME_FORMS = [("(?:licensed|released) under(?: the)? {name}(?= licen[cs]e| terms| or | and |$)", 2, 0.95),
                     (GRANT + " {name} licen[cs]e", 2, 0.95), *NAMED]
VERSION_ENDS = r"(?! \d{1,2}(?![^ ]))"  # "2" is not the version in "2.7"


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern  # a group, if there is one, is the place of the detection
    priority: int
    confidence: float


def whole_words(pattern: str) -> re.Pattern:
    return re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")


def identifier_rules() -> list[Rule]:
    """One rule per SPDX identifier, which may stand anywhere in the line's expression."""
    labels = {label for label, _, _ in LICENSES + SHARED_NAMES} - {"bsd"}
    words = {label: re.sub("[-.]", " ", label) for label in labels}
    one = "(?:" + "|".join(sorted(words.values(), key=len, reverse=True)) + ")"
    others = rf"(?:{one}(?: only| or later)?(?: with(?: [^ ]+){{1,4}}? exception(?: \d \d)?)? (?:or|and) )*"
    return [Rule(label, ("spdx license identifier",), whole_words(f"spdx license identifier {others}({words[label]})"), 3, 1.0)
            for label in sorted(labels)]


def signature_rules() -> list[Rule]:
    """All rules in order of priority, the plain phrases last."""
    rules = identifier_rules()
    rules += [Rule(label, (start,), whole_words(start + rest.replace(" ...", "...").replace("...", "(?: [^ ]+){0,150}?")), 2, 0.95)
              for label, start, rest in BODIES]
    rules += [Rule(label, ("as published by the free software foundation",), whole_words(
        f"gnu {name} as published by the free software foundation(?: either)? version {version}(?: 0)?" + VERSION_ENDS), 2, 0.95)
        for label, _, name, version in GNU_VERSIONS]
    rules += [Rule(label, keywords, whole_words(form.format(name=f"(?:{name}){VERSION_ENDS}")), priority, confidence)
              for names, forms in ((LICENSES, FORMS), (SHARED_NAMES, SHARED_NAME_FORMS))
              for label, keywords, name in names for form, priority, confidence in forms]
    rules += [Rule(label, (phrase,), whole_words(phrase), 0, 0.7) for phrase, label in PHRASES.items()]
    return sorted(rules, key=lambda r: -r.priority)


@dataclass(frozen=True)
class Detection:
    start: int  # in characters of the words joined by single spaces
    end: int
    rule: Rule


def resolve(found: list[Detection]) -> list[Detection]:
    """Drop detections that lie within another of the same or a higher priority.

    Of detections with the same span and priority the first rule's stays.
    """
    kept: list[Detection] = []
    ordered = sorted(found, key=lambda d: (d.start, -d.end, -d.rule.priority))
    reach: dict[int, int] = defaultdict(lambda: -1)  # by priority: how far earlier detections reach
    for d in ordered:
        if all(end < d.end for priority, end in reach.items() if priority >= d.rule.priority):
            kept.append(d)
        reach[d.rule.priority] = max(reach[d.rule.priority], d.end)
    return kept


class Scanner:
    SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122 or 65 <= b <= 90))
    TO_WORDS = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))

    def __init__(self) -> None:
        self.rules = signature_rules()
        self.by_keyword: dict[str, list[int]] = defaultdict(list)
        for k, rule in enumerate(self.rules):
            for keyword in rule.keywords:
                self.by_keyword[f" {keyword} "].append(k)
        self.phrases = {phrase: (whole_words(phrase), label) for phrase, label in PHRASES.items()}

    def detect(self, text: str) -> list[Detection]:
        padded = f" {text} "
        due = sorted({k for keyword, rules in self.by_keyword.items() if keyword in padded for k in rules})
        return resolve([Detection(*m.span(m.lastindex or 0), self.rules[k])
                        for k in due for m in self.rules[k].pattern.finditer(text)])

    def scan(self, text: str) -> tuple:
        """Words, phrase places, first and last place, phrase labels, all labels and score of a text."""
        words = text.encode("utf-8").translate(self.TO_WORDS).split()
        joined = b" ".join(words).decode("utf-8")
        places = [(m.start(), label) for phrase, (pattern, label) in self.phrases.items() if phrase in joined
                  for m in pattern.finditer(joined)]
        found = self.detect(joined)
        base = {label for _, label in places}
        word_at = lambda start: joined.count(" ", 0, start)
        return (len(words), len(places), word_at(min(places)[0]) if places else None,
                word_at(max(places)[0]) if places else None, ",".join(sorted(base)),
                ",".join(sorted(base | {d.rule.label for d in found})), max((d.rule.confidence for d in found), default=0.0))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """What each row's text says about its license.

    n_words; n_base, first_word and last_word: places of the plain phrases; base_labels and
    labels, sorted and joined by commas; score: confidence of the strongest detection. A null or
    empty text has no words, no labels and score 0.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            columns = list(zip(*(scanner.scan(t.as_py()) for t in batch.column(1)))) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(RESULT)[1:]))], schema=RESULT)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(read_documents(spark, folder))
