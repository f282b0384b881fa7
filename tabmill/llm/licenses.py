"""Detect licence statements by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of the patterns they match.
The identifier sequence is then matched against ordered rules. This distinguishes a licence grant from a mention
of its name, and related licences from each other by their clauses. The scan runs as a single projection in the JVM.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import let, struct_of
from tabmill.llm.license_rules import (
    CATEGORIES,
    CONTEXT_WORDS,
    KEYWORDS,
    LEGAL_TERMS,
    QUALIFIER_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

_PROSE, _UNKNOWN = "prose", "unknown"

# A sentence ends at terminal punctuation (except in abbreviations), or at a blank or comment-marker-only line.
_SENTENCE_END = r"\s(?<=[.!?]\s)(?<!\b(?i:v|inc|ltd|co|corp)\.\s)|\n[\s#*/;>=-]*\n"
# Allow one unrelated sentence, such as a name or a heading, between consecutive sentences of a rule.
_SENTENCE_GAP_PATTERN = f"(?: (?:{_PROSE}|{_UNKNOWN}|copyright))? "


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category``, ``n_unknown`` and ``evidence`` for each input row.

    ``licenses`` holds sorted SPDX identifiers, without a version if the text gives none. ``category`` is the most
    restrictive of their categories. If no licence is detected, it is ``unknown`` when the text has legal sentences
    and ``none`` otherwise, including for null or empty text. ``evidence`` lists the legal sentences with their
    zero-based ``sentence_no`` and ``identifiers``, and ``n_unknown`` counts the unrecognised ones. "All rights
    reserved" counts as a licence unless another licence immediately follows it, as in many file headers.
    """
    sentences = F.filter(
        F.split("text", _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}")
    )
    labelled_sentences = F.transform(
        F.when(_has_keyword(F.col("text")), sentences).otherwise(F.array()),
        lambda sentence, index: struct_of(
            sentence_no=index,
            identifiers=_classify_sentence(sentence),
            sentence=sentence,
        ),
    )
    identifier_sequence = F.array_join(F.flatten("sentences.identifiers"), " ")
    matches_df = docs.select("doc_id", labelled_sentences.alias("sentences")).select(
        "doc_id",
        _match_rules(identifier_sequence, RULES).alias("rules"),
        F.filter("sentences", lambda sentence: sentence.identifiers[0] != _PROSE).alias(
            "evidence"
        ),
    )
    strictest_category = F.get(F.lit(list(CATEGORIES)), F.array_max("rules.strictness"))
    return matches_df.select(
        "doc_id",
        F.sort_array(F.array_distinct("rules.license")).alias("licenses"),
        F.coalesce(
            strictest_category,
            F.when(F.size("evidence") > 0, _UNKNOWN).otherwise("none"),
        ).alias("category"),
        F.size(
            F.filter("evidence", lambda sentence: sentence.identifiers[0] == _UNKNOWN)
        ).alias("n_unknown"),
        "evidence",
    )


def normalise_sentence(sentence: Column) -> Column:
    """Normalise case and spelling, and strip punctuation and comment markers."""
    standardised = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    standardised = F.replace(standardised, F.lit("©"), F.lit(" copyright "))
    without_full_stops = F.regexp_replace(standardised, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(without_full_stops, r"[^\p{L}\p{N}.+]+", " "))


def _has_keyword(text: Column) -> Column:
    return let(
        F.lower(text), lambda lowercase_text: _contains_any(lowercase_text, KEYWORDS)
    )


def _contains_any(lowercase_text: Column, phrases: Sequence[str]) -> Column:
    def contains_phrase(words: Sequence[str]) -> Column:
        """Check substrings first so that the slower regex runs on few texts."""
        has_all_words = reduce(
            and_, map(lowercase_text.contains, sorted(words, key=len, reverse=True))
        )
        return (
            has_all_words & lowercase_text.rlike(r"[^\p{L}\p{N}]++".join(words))
            if len(words) > 1
            else has_all_words
        )

    return reduce(or_, [contains_phrase(phrase.split()) for phrase in phrases])


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifiers of the patterns a sentence matches, or a single ``unknown`` or ``prose`` label."""

    def classify_normalised(normalised: Column) -> Column:
        def is_valid_match(identifiers: Column) -> Column:
            has_non_qualifier = F.exists(
                identifiers, lambda name: ~name.rlike(QUALIFIER_PATTERN)
            )
            return (F.size(identifiers) > 0) & (
                has_non_qualifier | _contains_any(normalised, CONTEXT_WORDS)
            )

        fallback = F.array(
            F.when(normalised.rlike(LEGAL_TERMS), _UNKNOWN).otherwise(_PROSE)
        )
        return let(
            _match_sentence_patterns(normalised, SENTENCE_PATTERNS),
            lambda ids: F.when(is_valid_match(ids), ids).otherwise(fallback),
        )

    return F.when(
        _has_keyword(sentence), let(normalise_sentence(sentence), classify_normalised)
    ).otherwise(F.lit([_PROSE]))


def _match_sentence_patterns(normalised: Column, patterns: Mapping[str, str]) -> Column:
    """Return the identifiers of the patterns found in a normalised sentence, ordered by match position."""
    starts = F.array(
        *[
            F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b"))
            for pattern in patterns.values()
        ]
    )
    matches = F.zip_with(
        starts,
        F.lit(list(patterns)),
        lambda start, name: struct_of(start=start, name=name),
    )
    return F.sort_array(F.filter(matches, lambda match: match.start > 0))["name"]


def _match_rules(identifier_sequence: Column, rules: Sequence[Rule]) -> Column:
    """Find non-overlapping rule matches from left to right, using the first matching rule at each position."""
    patterns = [
        _SENTENCE_GAP_PATTERN.join(map(re.escape, rule.sentences)) for rule in rules
    ]
    matches = F.regexp_extract_all(
        identifier_sequence,
        F.lit(rf"(?<!\S)(?:reserved )?({'|'.join(patterns)})(?!\S)"),
        1,
    )
    rule_indices = F.transform(
        matches,
        lambda match: F.array_position(
            F.array(*[match.rlike(f"^{pattern}$") for pattern in patterns]), True
        )
        - 1,
    )
    license_names = F.lit([rule.license for rule in rules])
    strictness = F.lit([CATEGORIES.index(rule.category) for rule in rules])
    return F.transform(
        rule_indices,
        lambda index: struct_of(
            license=license_names[index], strictness=strictness[index]
        ),
    )
