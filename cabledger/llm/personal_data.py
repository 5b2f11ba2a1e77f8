"""Find and redact personal data by weak supervision, in SQL functions only.

Loose patterns propose candidate spans. Regex, gazetteer and context labelers vote on each.
Expectation-maximization over the votes of the whole corpus estimates how reliable each labeler
is, and its verdicts train the span classifier that has the last word. No hand labels are needed.

Everything about a text happens within its row. The only shuffle is the count of vote patterns.
Offsets are in code points, from 0, with the end excluded.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    get,
    inline_outer,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from cabledger.llm.expressions import let, running_totals
from cabledger.llm.personal_data_kinds import (
    VALIDATED_KINDS,
    INSTITUTION_WORDS,
    PII_KINDS,
    TECHNICAL_CUES,
    PiiKind,
    any_word_pattern,
)
from cabledger.llm.text import text_or_empty
from cabledger.llm.weak_supervision import estimate_reliabilities, fit_logistic

LABELERS = (
    "well_formed",
    "repetitive",
    "listed",
    "institution",
    "announced",
    "technical",
)
SHAPE_FEATURES = ("long", "assigned", "opens_sentence")

_KIND_NAMES = [kind.name for kind in PII_KINDS]
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on a candidate's votes and shape, with an offset for each kind."""

    reliabilities: dict[str, float]
    weights: list[float]
    offsets: dict[str, float]

    def spans(self, found: Column | str) -> Column:
        """The :func:`candidates` that are personal data, as ``kind``, ``start`` and ``end``.

        Spans of the certain kinds always stay. Spans of different kinds may overlap.
        """

        def is_personal(candidate: Column) -> Column:
            offsets = map_from_arrays(
                lit(list(self.offsets)), lit([*self.offsets.values()])
            )
            terms = zip_with(
                candidate["evidence"], lit(self.weights), lambda x, w: x * w
            )
            log_odds = aggregate(terms, offsets[candidate["kind"]], lambda a, b: a + b)
            return candidate["kind"].isin(*VALIDATED_KINDS) | (log_odds > 0)

        return transform(
            F.filter(found, is_personal), lambda span: span.dropFields("evidence")
        )


def find_candidate_spans(text: Column | str) -> Column:
    """Every span that might be personal data, by kind and then by start.

    Each has ``kind``, ``start``, ``end`` and ``evidence``: the votes of the ``LABELERS`` followed
    by the ``SHAPES``. Matches of one kind are leftmost and do not overlap. A null or empty text
    has none, and a long one is searched whole.
    """

    def all_kinds(whole: Column) -> Column:
        arrays = []
        for trigger, kinds in groupby(PII_KINDS, lambda kind: kind.trigger):
            found = concat(*(_find_spans_of_kind(kind, whole) for kind in kinds))
            is_possible = whole.rlike(trigger) if trigger else lit(True)
            arrays.append(when(is_possible, found).otherwise(array()))
        return concat(*arrays)

    return let(text_or_empty(text), all_kinds)


def fit_span_classifier(documents: DataFrame, found: Column | str) -> SpanClassifier:
    """Train the classifier on the :func:`candidates` of all rows, repeated ones included.

    At most one count per kind and combination of nine flags reaches this process. Without any
    candidates, as in an empty table, the classifier accepts the certain kinds alone.
    """
    spans = documents.select(inline_outer(found))
    patterns = sorted(
        spans.groupBy("kind", "evidence").count().dropna(subset="kind").collect()
    )
    kinds = np.array([_KIND_NAMES.index(kind) for kind, _, _ in patterns], int)
    evidence = np.array([flags for _, flags, _ in patterns]).reshape(
        -1, len(LABELERS + SHAPE_FEATURES)
    )
    counts = np.array([count for _, _, count in patterns], float)

    certain = np.isin(_KIND_NAMES, VALIDATED_KINDS)[kinds]
    accuracies, beliefs = estimate_reliabilities(
        evidence[:, : len(LABELERS)], counts, certain
    )
    # The classifier is asked only about uncertain kinds. Damped counts keep a flood of harmless
    # candidates from drowning the rare patterns that matter.
    features = np.hstack(
        [evidence, np.ones((len(kinds), 1)), np.eye(len(PII_KINDS))[kinds]]
    )
    fitted = fit_logistic(features, beliefs, np.log1p(counts) * ~certain)
    weights, intercept, offsets = np.split(
        fitted, [evidence.shape[1], evidence.shape[1] + 1]
    )
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)),
        weights.tolist(),
        dict(zip(_KIND_NAMES, (intercept + offsets).tolist(), strict=True)),
    )


def redact(text: Column | str, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans become one, named after the first; of two that start together, after the
    longer. A text without spans, and a null one, stay as they are.
    """
    text = col(text) if isinstance(text, str) else text

    def blanked(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted apart, text is uncovered wherever one more span starts only
        # after all earlier ones have ended.
        def up_to(span: Column, i: Column) -> Column:
            free_from = coalesce(get(ends, i - 1), lit(0))
            kept = substring(text, free_from + 1, span["start"] - free_from)
            marker = concat(kept, lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= free_from, marker)

        tail = substr(text, coalesce(array_max(ends), lit(0)) + 1)
        return concat(array_join(transform(starts, up_to), ""), tail)

    def opening(span: Column) -> Column:
        return struct(
            span["start"].alias("start"), -span["end"], span["kind"].alias("kind")
        )

    def sorted_apart(found: Column) -> Column:
        starts = array_sort(transform(found, opening))
        return let(array_sort(found["end"]), lambda ends: blanked(starts, ends))

    return let(spans, sorted_apart)


def redact_documents(documents: DataFrame) -> DataFrame:
    """Fit a classifier to the documents and :func:`redact` their ``text``.

    Every row and every other column stays as it is, whatever its name, and so do null texts.
    """
    found = find_candidate_spans("text")
    spans = fit_span_classifier(documents, found).spans(found)
    return documents.withColumn("text", redact("text", spans))


def _find_spans_of_kind(kind: PiiKind, text: Column) -> Column:
    """The text alternates between gaps and matches, so their lengths add up to the offsets."""

    def candidate(part: Column, end: Column) -> Column:
        match = part["match"]
        before = right(part["gap"], lit(_CONTEXT_CHARACTERS))
        described = struct(
            lit(kind.name).alias("kind"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            _span_features(kind, match, before).alias("evidence"),
        )
        return when(kind.check(match), described) if kind.check else described

    def located(parts: Column) -> Column:
        lengths = transform(
            parts, lambda part: length(part["gap"]) + length(part["match"])
        )
        return array_compact(zip_with(parts, running_totals(lengths), candidate))

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(matches))
        parts = zip_with(
            gaps, matches, lambda g, m: struct(g.alias("gap"), m.alias("match"))
        )
        return when(size(matches) > 0, let(parts, located)).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), with_gaps)


def _span_features(kind: PiiKind, match: Column, before: Column) -> Column:
    def follows(cues: str) -> Column:
        filler = "at|de|es|est|is|ist|me|no|number|on|to|us"
        return lower(before).rlike(
            rf"{any_word_pattern(cues)}(?:\W+(?:{filler})){{0,2}}\W*$"
        )

    flags = {
        "well_formed": match.rlike(kind.strict) if kind.strict else lit(False),
        "repetitive": match.rlike(r"^(\S++) \1(?!\S)|^\W?(\w)(?:\W*+\2)++$"),
        "listed": match.rlike(kind.known),
        "institution": match.rlike(rf"^\D*{any_word_pattern(INSTITUTION_WORDS)}"),
        "announced": follows(kind.cues),
        "technical": follows(TECHNICAL_CUES),
        "long": length(match) > 30,
        "assigned": before.rlike("""[:=] ?["']?$"""),
        "opens_sentence": before.rlike(r"(?:^|[.!?] |\n)\z"),
    }
    objections = ("repetitive", "institution", "technical")
    signs = {
        name: -1 if name in objections else 1 for name in LABELERS + SHAPE_FEATURES
    }
    return array(*(flags[name].cast("int") * sign for name, sign in signs.items()))
