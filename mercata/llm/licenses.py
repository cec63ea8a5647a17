"""Find license statements in whole texts with ordered signature rules, in Spark SQL alone.

Texts are compared as words: runs of digits, letters a-z (A-Z counting as these) and
non-ASCII characters, with one space between. Every rule is a regular expression over such words,
with a keyword that a text must hold before the expression is tried at all. Where
detections overlap, one that lies inside another of higher or equal priority goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table

# A text without any of these holds no license statement, and no rule is tried on it.
GATE = ("licen", "spdx", "permission", "redistribution", "public domain", "gpl", "fdl", "(?<![a-z0-9])mpl", "eupl", "cddl",
        "(?:released|distributed|published|available|provided|covered|governed) under", "(?:covered|governed) by")

# Phrases whose places are all reported, and their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_V = "(?: ?v(?:er(?:sion)?)?)? ?"  # before the number: "gpl 3", "gpl v3", "gplv3", "gpl version 3"
_GPL = "(?:gpl|general public licen[cs]e(?: gpl)?)"
_LGPL = "(?:gnu )?(?:lgpl|(?:lesser|library) (?:gpl|general public licen[cs]e)(?: lgpl)?)"
_AGPL = "(?:gnu )?(?:agpl|affero (?:gpl|general public licen[cs]e)(?: agpl)?)"
_GFDL = "(?:gnu )?(?:gfdl|fdl|free documentation licen[cs]e(?: g?fdl)?)"
_MPL = "(?:mpl|mozilla public licen[cs]e(?: mpl)?)"
# Names of licenses: label, keywords of which a text must hold one, and the name as it is written in words.
NAMES = {
    "mit": (" mit| expat", "(?:mit|expat)"),
    "mit-0": (" mit", "mit (?:0|no attribution)"),
    "x11": (" x11", "x11"),
    "apache-1.1": (" apache", f"apache(?: software)?(?: license)?{_V}1 1"),
    "apache-2.0": (" apache", f"apache(?: software)?(?: license)?{_V}2(?: 0)?"),
    "gpl-1.0": (" gpl| general public", f"(?:gnu )?{_GPL}{_V}1(?: 0)?"),
    "gpl-2.0": (" gpl| general public", f"(?:gnu )?{_GPL}{_V}2(?: 0)?"),
    "gpl-3.0": (" gpl| general public", f"(?:gnu )?{_GPL}{_V}3(?: 0)?"),
    "lgpl-2.0": (" lgpl| library g| lesser g", f"{_LGPL}{_V}2(?: 0)?"),
    "lgpl-2.1": (" lgpl| library g| lesser g", f"{_LGPL}{_V}2 1"),
    "lgpl-3.0": (" lgpl| library g| lesser g", f"{_LGPL}{_V}3(?: 0)?"),
    "agpl-3.0": (" agpl| affero", f"{_AGPL}{_V}3(?: 0)?"),
    "gfdl-1.2": ("fdl| free documentation", f"{_GFDL}{_V}1 2"),
    "gfdl-1.3": ("fdl| free documentation", f"{_GFDL}{_V}1 3"),
    "bsd": (" bsd", "bsd(?: style)?"),
    "0bsd": ("bsd", "(?:0bsd|zero clause bsd|bsd 0 clause)"),
    "bsd-2-clause": ("bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3-clause": (" bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    "bsd-4-clause": (" bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    "isc": (" isc", "isc"),
    "zlib": (" zlib", "zlib(?: libpng)?"),
    "libpng": (" libpng", "libpng"),
    "curl": (" curl", "curl"),
    "ntp": (" ntp", "ntp"),
    "openssl": (" openssl", "openssl"),
    "postgresql": (" postgresql", "postgresql"),
    "mpl-1.1": (" mpl| mozilla", f"{_MPL}{_V}1 1"),
    "mpl-2.0": (" mpl| mozilla", f"{_MPL}{_V}2(?: 0)?"),
    "epl-1.0": (" epl| eclipse", f"(?:epl|eclipse public license){_V}1(?: 0)?"),
    "epl-2.0": (" epl| eclipse", f"(?:epl|eclipse public license){_V}2(?: 0)?"),
    "eupl-1.1": (" eupl| european union", f"(?:eupl|european union public licen[cs]e){_V}1 1"),
    "eupl-1.2": (" eupl| european union", f"(?:eupl|european union public licen[cs]e){_V}1 2"),
    "cddl-1.0": (" cddl| common development", f"(?:cddl|common development and distribution license){_V}1(?: 0)?"),
    "cpl-1.0": (" cpl| common public", f"(?:cpl|common public license){_V}1(?: 0)?"),
    "artistic-1.0": (" artistic", f"artistic(?: license)?{_V}1(?: 0)?"),
    "artistic-2.0": (" artistic", f"artistic(?: license)?{_V}2(?: 0)?"),
    "bsl-1.0": (" boost", f"boost(?: software)?(?: license)?{_V}1(?: 0)?"),
    "busl-1.1": (" business source", f"business source(?: license)?{_V}1 1"),
    "python-2.0": (" python software| psf", "(?:python software foundation|psf)"),
    "php-3.01": (" php", f"php(?: license)?{_V}3(?: 01)?"),
    "ruby": (" ruby", "ruby"),
    "perl": (" perl", "perl"),
    "tcl": (" tcl", "tcl tk"),
    "unlicense": (" unlicense", "unlicense"),
    "wtfpl": (" wtfpl| what the fuck", "(?:wtfpl|do what the fuck you want to public license)"),
    "beerware": (" beerware", "beerware"),
    "json": (" json", "json"),
    "ofl-1.1": (" ofl| open font", f"(?:ofl|(?:sil )?open font license){_V}1 1"),
    "ms-pl": (" ms pl| microsoft", "(?:ms pl|microsoft public)"),
    "ms-rl": (" ms rl| microsoft", "(?:ms rl|microsoft reciprocal)"),
    "cc0-1.0": (" cc0| creative commons", "(?:cc0|creative commons zero)(?: 1 0)?"),
    "cc-by": (" cc| creative commons", "(?:cc|creative commons) (?:by|attribution)"),
    "cc-by-sa": (" cc| creative commons", "(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)"),
    "cc-by-nd": (" cc| creative commons", "(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s)"),
    "cc-by-nc": (" cc| creative commons", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)"),
    "cc-by-nc-sa": (" cc| creative commons", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)"),
    "cc-by-nc-nd": (" cc| creative commons", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)"),
    "odbl-1.0": (" odbl| open database", "(?:odbl|open database license)(?: 1 0)?"),
    "odc-by-1.0": (" odc| open data", "(?:odc by|open data commons attribution license)(?: 1 0)?"),
    "pddl-1.0": (" pddl| public domain", "(?:pddl|public domain dedication and license)(?: 1 0)?"),
    "ogl-uk-3.0": (" open government", "open government licen[cs]e(?: v3| 3 0)?"),
    "openrail": ("rail| responsible ai", "(?:open ?rail|responsible ai)(?: m)?"),
    "llama": (" llama", "llama(?: \\d)*(?: community)?"),
    "proprietary": (" proprietary| commercial", "(?:proprietary|commercial)"),
    # After the names with a version, which come first where both fit the same words.
    "gpl": (" gpl| general public", f"(?:gnu )?{_GPL}"),
    "lgpl": (" lgpl| library g| lesser g", _LGPL),
    "agpl": (" agpl| affero", _AGPL),
    "gfdl": ("fdl| free documentation", _GFDL),
    "mpl": (" mpl| mozilla", _MPL),
}
# Names that also mean something else: only the word "license" after them makes them a license.
UNCLEAR = {"mit", "x11", "bsd", "isc", "zlib", "libpng", "curl", "ntp", "openssl", "postgresql", "python-2.0", "php-3.01", "ruby", "perl",
           "tcl", "json", "llama", "proprietary"}
# Names with a version that need no other word beside them.
ALONE = ("gpl-", "lgpl-", "agpl-", "gfdl-", "mpl-", "eupl-", "cddl-")
_CLOSING = "(?: licen[cs]e|(?<=licen[cs]e))"  # the word may be the last of the name
# The ways to state a license: priority, expression with the name in place of {}, and the labels it is for.
FORMS = (
    (3, "spdx license identifier {}(?: only| or later)?", NAMES),
    (2, "(?:dual |re)?licensed (?:under|with|by) (?:the |an? )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?(?: \\d+ \\d+)?(?: international)?", NAMES),
    (2, f"(?:released|distributed|published|available|provided|covered|governed) (?:under|by) (?:the |an? )?(?:terms of (?:the )?)?{{}}{_CLOSING}", NAMES),
    (2, "(?:(?:released|distributed|published|available|provided|covered|governed) under|(?:covered|governed) by) (?:the |an? )?(?:terms of (?:the )?)?{}",
     NAMES.keys() - UNCLEAR),
    (1, "{}", [label for label in NAMES if label.startswith(ALONE)]),
    (1, f"{{}}{_CLOSING}(?: agreement)?(?: \\d+ \\d+)?", NAMES),
)
# Sentences of the license texts themselves, with a keyword.
TEXTS = (
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "permission", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("ofl-1.1", "permission", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("gfdl", "permission", "permission is granted to copy distribute and or modify this document"),
    ("gpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2.0", "in compliance", "you may not use this file except in compliance with the license"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "public domain", "(?:dedicated|released|placed|belongs?|is) (?:in|to|into) the public domain"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "permission", "no part of this (?:publication|work|book) may be reproduced [^ ]+(?: [^ ]+){0,30} permission"),
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS = "array<struct<start:bigint,end:bigint>>"


def _rules() -> Column:
    """All rules in order, as one constant column."""
    rules = [(label, 0, True, phrase, phrase) for phrase, label in BASE.items()]
    rules += [(label, priority, False, keywords, form.replace("{}", name))
              for priority, form, labels in FORMS for label, (keywords, name) in NAMES.items() if label in labels]
    rules += [(label, 4, False, keyword, text) for label, keyword, text in TEXTS]
    return F.array(*[F.struct(F.lit(i).alias("number"), F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(base).alias("base"),
                              F.array(*map(F.lit, keywords.split("|"))).alias("keywords"), F.lit(f"(?<= )(?:{text})(?= )").alias("pattern"))
                     for i, (label, priority, base, keywords, text) in enumerate(rules)])


def _places(words: Column, pattern: Column) -> Column:
    """Spans of words that match ``pattern``, counted by the spaces before and inside each match."""
    spaces = lambda s: (F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))).cast("bigint")
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(words, pattern), F.lit(1), F.size(found)),
                       lambda match, gap: F.struct(spaces(gap).alias("gap"), spaces(match).alias("inside")))
    state = f"struct<at:bigint,spans:{_SPANS}>"

    def add(held, step):
        at = held["at"] + step["gap"]
        span = F.struct((at - 1).alias("start"), (at + step["inside"]).alias("end"))
        return F.struct((at + step["inside"]).alias("at"), F.concat(held["spans"], F.array(span)).alias("spans")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")).cast(state)
    return F.aggregate(steps, start, add, lambda held: held["spans"])


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, also where a filter on the result repeats the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _outranks(e: Column, d: Column) -> Column:
    """Whether detection ``e`` holds ``d`` inside and comes first: by priority, length, then order of the rules."""
    rank = lambda x: F.struct(x["priority"], x["end"] - x["start"], -x["number"])
    return (e["start"] <= d["start"]) & (e["end"] >= d["end"]) & (rank(e) > rank(d))


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words`` and ``detections`` of every row of ``docs``, with its id.

    A detection has the ``label``, the ``start`` and ``end`` of its words (from 0), its ``priority``
    (4: license text, 3: identifier, 2: statement, 1: name) and ``base``. Base detections are the
    places of the phrases in ``BASE``; they are never suppressed. A null text is empty. Rows with
    a null or repeated id are treated like any other. Other columns are ignored.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0)), " "), F.lit(" "))
    gate = F.lower("text").rlike("|".join(g.replace(" ", r"[\W_]+") for g in GATE))
    found = lambda text: F.flatten(F.transform(
        F.filter(_rules(), lambda r: F.exists(r["keywords"], lambda k: F.contains(text, k))),
        lambda r: F.transform(_places(text, r["pattern"]), lambda s: F.struct(
            r["label"].alias("label"), s["start"].alias("start"), s["end"].alias("end"), r["priority"].alias("priority"),
            r["base"].alias("base"), r["number"].alias("number")))))
    kept = lambda all_: F.filter(all_, lambda d: d["base"] | ~F.exists(all_, lambda e: _outranks(e, d)))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                .select(F.col("id").alias(id_col), F.regexp_count("text", F.lit(_WORD_ANY_CASE)).cast("bigint").alias("n_words"),
                        F.coalesce(F.when(gate, _let(words, lambda text: _let(found(text), kept))), F.array()).alias("detections")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, and the places of the three base phrases."""
    found = license_statements(table(spark, tables_dir, "documents"))
    base = F.filter("detections", lambda d: d["base"])
    starts = F.transform("base", lambda d: d["start"])
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda d: d["label"]))), ",")
    return (found.withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                    F.array_max(starts).alias("last_word"), joined("base").alias("base_labels"), joined("detections").alias("labels"),
                    # A name alone is weak evidence, the license's own text the strongest.
                    F.coalesce((F.array_max(F.transform("detections", lambda d: d["priority"])) + 1) / 5, F.lit(0.0)).alias("score")))
