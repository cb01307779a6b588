"""Detect personal data (PII) using fixed rules and patterns bootstrapped from them.

Each candidate identifier in a text is a mention, and its value is an instance. A mention's context
words and character shape form its lexical patterns. Instances matched by the rules are the seeds.
Belief scores then propagate over the bipartite graph of patterns and instances: a pattern is trusted
if most of its instances are labelled with the same kind, and an instance is labelled if trusted
patterns extract it (Agichtein and Gravano, "Snowball", 2000). This finds identifiers that no rule
covers, such as a local phone number after "call me on".

The implementation uses only DataFrame expressions, aggregations and joins.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
)

from wakeline.llm.documents import (
    ROW_KEY,
    broadcast_if_small,
    checkpoint_to_storage,
    select_keyed_texts,
    row_key_join_condition,
)
from wakeline.llm.identifier_rules import find_rule_spans
from wakeline.llm.text_spans import locate_matches, replace_spans

MIN_MENTION_CHARS = 7
DISCOVERED_PREFIX = "likely_"

_OBFUSCATED_AT_PATTERN = r"[(\[]at[)\]]"
_GROUPED_DIGITS_PATTERN = (
    r"\+?(?:\(?[0-9]{1,8}\)?[ -]){1,6}[0-9]{1,8}(?![A-Za-z0-9@]|[.-][0-9])"
)
_ALPHANUMERIC_ID_PATTERN = (
    rf"(?=[A-Za-z._%+-]*+(?:[0-9@]|{_OBFUSCATED_AT_PATTERN}))"
    rf"\+?[A-Za-z0-9]++(?:(?:[._%+@-]|{_OBFUSCATED_AT_PATTERN})[A-Za-z0-9]++)*+"
)
_MENTION_PATTERN = (
    rf"(?<![A-Za-z0-9._%+-])(?:{_GROUPED_DIGITS_PATTERN}|{_ALPHANUMERIC_ID_PATTERN})"
)


class BootstrapConfig(NamedTuple):
    """The number of propagation iterations and the thresholds for trusting a pattern."""

    iterations: int = 3
    min_support: float = 3.0
    min_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, row key and two arrays of spans (`kind`, `start`, `end`) in code points.

    `ruled` holds the matches of the fixed rules. `discovered` holds the remaining mentions of labelled
    instances, sorted by kind and start, with the kind prefixed by `likely_`. `seeds` (`value`, `kind`)
    supplies additional known identifiers of any kind, such as customer numbers.

    Null or empty texts have no spans. Duplicate rows and rows with null ids each get a result. An
    instance counts once regardless of how often it is mentioned. Ties between kinds resolve to the
    alphabetically last.
    """
    scanned = checkpoint_to_storage(
        _extract_spans_and_mentions(select_keyed_texts(docs)), "mentions"
    )
    mentions = scanned.select(*ROW_KEY, inline("mentions"))
    beliefs = propagate_beliefs(
        mentions, _seed_label_scores(mentions, seeds), bootstrap
    )

    rule_spans = scanned.select(*ROW_KEY, inline("ruled")).drop("kind").distinct()
    labelled_mentions = mentions.join(rule_spans, rule_spans.columns, "left_anti").join(
        beliefs, "instance"
    )
    span = struct(concat(lit(DISCOVERED_PREFIX), "kind").alias("kind"), "start", "end")
    discovered = labelled_mentions.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(span)).alias("discovered")
    )
    uncovered_spans = F.filter(
        coalesce("discovered", array()),
        lambda candidate: ~exists(
            "ruled",
            lambda rule_span: (rule_span.start <= candidate.start)
            & (candidate.end <= rule_span.end),
        ),
    )
    joined = scanned.join(discovered, ROW_KEY, "left")
    return joined.select(
        "doc_id", *ROW_KEY, "ruled", uncovered_spans.alias("discovered")
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span of personal data with a label such as `[EMAIL]`, preserving all rows and columns.

    If an `n_chars` column exists, it is recomputed for redacted rows. All other rows are unchanged.
    """

    def to_labelled_span(span: Column) -> Column:
        kind = upper(replace(span.kind, lit(DISCOVERED_PREFIX)))
        label = concat(lit("["), kind, lit("]"))
        return struct(
            span.start.alias("start"), span.end.alias("end"), label.alias("label")
        )

    spans = transform(concat("ruled", "discovered"), to_labelled_span).alias("spans")
    detections = find_personal_data(docs, seeds, bootstrap).select(*ROW_KEY, spans)
    detections = broadcast_if_small(
        detections.filter("size(spans) > 0").dropDuplicates(ROW_KEY), size("spans")
    )
    redacted = when(
        detections["spans"].isNotNull(),
        replace_spans(docs["text"], detections["spans"]),
    )
    joined = docs.join(
        detections, row_key_join_condition(docs, detections), "left"
    ).select(struct(docs["*"]).alias("doc"), redacted.alias("redacted"))
    doc = col("doc").withField("text", coalesce("redacted", "doc.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", coalesce(length, "doc.n_chars"))
    return joined.select(doc.alias("doc")).select("doc.*")


def propagate_beliefs(
    mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return `instance`, `kind` and `belief` for the seeds and all instances extracted by trusted patterns."""
    edges = checkpoint_to_storage(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct(),
        "graph",
    )
    beliefs = seeds = checkpoint_to_storage(seeds, "seeds")
    num_instances = max(edges.select("instance").distinct().count(), 1)
    base_rates = checkpoint_to_storage(
        seeds.groupBy("kind").agg((count("*") / num_instances).alias("base_rate")),
        "rates",
    )
    for _ in range(bootstrap.iterations):
        trusted_patterns = broadcast_if_small(
            select_trusted_patterns(edges, beliefs, base_rates, bootstrap)
        )
        extracted = edges.join(trusted_patterns, "pattern")
        noisy_or = 1 - exp(F.sum(log1p(-col("confidence"))))
        kind_scores = extracted.groupBy("instance", "kind").agg(
            F.round(noisy_or, 9).alias("belief")
        )
        inferred = _select_top_kind(kind_scores).join(seeds, "instance", "left_anti")
        beliefs = checkpoint_to_storage(seeds.unionByName(inferred), "beliefs")
    return beliefs


def select_trusted_patterns(
    edges: DataFrame,
    beliefs: DataFrame,
    base_rates: DataFrame,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """Return `pattern`, `kind` and `confidence` for patterns that meet the support and confidence thresholds.

    Confidence is the belief-weighted fraction of a pattern's instances that have its top kind, corrected
    for that kind's base rate. Smoothing with one extra unlabelled instance keeps it below 1.
    """
    by_kind = (
        edges.join(beliefs, "instance", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.round(F.sum("belief"), 9).alias("support"), count("*").alias("instances")
        )
    )
    top_kinds = by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        F.sum("instances").alias("instances"),
    )
    supported = top_kinds.select("pattern", "best.*", "instances").filter(
        col("support") >= bootstrap.min_support
    )
    confidence = expr(
        "try_divide(support / (instances + 1) - base_rate, 1 - base_rate)"
    )
    scored = supported.join(base_rates, "kind").select(
        "pattern", "kind", confidence.alias("confidence")
    )
    return scored.filter(col("confidence") >= bootstrap.min_confidence)


def _extract_spans_and_mentions(texts: DataFrame) -> DataFrame:
    """Extract each row's `ruled` spans and `mentions`. A cheap regex prefilter skips most texts."""
    text = col("text")
    prefiltered = texts.withColumn(
        "text", when(text.rlike(f"[0-9@]|{_OBFUSCATED_AT_PATTERN}"), text).otherwise("")
    )
    mentions = F.filter(
        locate_matches(text, _MENTION_PATTERN),
        lambda match: F.length(match.value) >= MIN_MENTION_CHARS,
    )
    extracted_cols = find_rule_spans(text).alias("ruled"), transform(
        mentions, _build_mention
    ).alias("mentions")
    return prefiltered.select("doc_id", *ROW_KEY, *extracted_cols)


def _instance_digest(value: Column) -> Column:
    """Hash an instance so that its raw value is not written to the work directories."""
    return unhex(md5(lower(value)))


def _build_mention(match: Column) -> Column:
    """Build a mention struct: offsets, instance digest, kind of any rule matching the full value, and patterns."""
    words_before = regexp_extract_all(lower(match.before), lit(r"\S+"), 0)
    words_after = regexp_extract_all(lower(match.after), lit(r"\S+"), 0)
    left2, left1 = (try_element_at(words_before, lit(index)) for index in (-2, -1))
    right1, right2 = (try_element_at(words_after, lit(index)) for index in (1, 2))
    shape = regexp_replace(regexp_replace(match.value, "[A-Za-z]+", "a"), "[0-9]", "9")
    placeholder, space = lit("<>"), lit(" ")
    patterns = array(
        concat(left1, space, placeholder),
        concat(left2, space, left1, space, placeholder),
        concat(left1, space, placeholder, space, right1),
        concat(placeholder, space, right1, space, right2),
        concat(lit("<"), shape, lit(">")),
    )
    full_matches = F.filter(
        find_rule_spans(match.value),
        lambda span: span.end - span.start == F.length(match.value),
    )
    return struct(
        match.start.alias("start"),
        match.end.alias("end"),
        _instance_digest(match.value).alias("instance"),
        get(full_matches, 0).kind.alias("rule_kind"),
        array_compact(patterns).alias("patterns"),
    )


def _seed_label_scores(mentions: DataFrame, extra_seeds: DataFrame | None) -> DataFrame:
    seeds = mentions.select("instance", col("rule_kind").alias("kind"))
    if extra_seeds is not None:
        hashed_seeds = extra_seeds.select(
            _instance_digest(col("value")).alias("instance"), "kind"
        )
        seeds = seeds.unionByName(
            hashed_seeds.join(seeds.select("instance").distinct(), "instance")
        )
    return _select_top_kind(
        seeds.filter("kind IS NOT NULL").withColumn("belief", lit(1.0))
    )


def _select_top_kind(kind_scores: DataFrame) -> DataFrame:
    top_kinds = kind_scores.groupBy("instance").agg(
        F.max(struct("belief", "kind")).alias("best")
    )
    return top_kinds.select("instance", "best.*")
