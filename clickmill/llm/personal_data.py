"""Detect and redact personal data (PII) with weak supervision (Ratner et al., NeurIPS 2016).

No hand-labeled data is needed. High-recall regexes extract candidate spans, and three labeling
functions vote on each: a strict pattern or checksum, a gazetteer, and the preceding context.
Expectation-maximisation estimates their accuracies from their agreement (Dawid and Skene, 1979)
and assigns every span a soft label. A linear classifier trained on these labels makes the final
prediction. Besides the votes, it uses hashed features of a span's tokens and context, so it
generalises to spans on which every labeling function abstains.

Matching and scoring use Column expressions only. Training needs only corpus-wide counts: per
combination of evidence values, and per hashed feature.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.operators.ordering import MAX_BROADCAST_ROWS
from clickmill.session import ensure_checkpoint_dir

# Gazetteers: common values for each kind of PII.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|io|info|co|uk|us|ca|au|de|fr|es|it|nl|ch|br|in|jp|cn|ru"
)
PRIVATE_NETWORKS = r"10|172\.1[6-9]|172\.2[0-9]|172\.3[01]|192\.168"
CARD_ISSUER_PREFIXES = "2[2-7]|3[04-8]|4|5[0-8]|6011|62|64|65"
DIALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
SAMPLE_SSNS = "078-05-1120|123-45-6789|219-09-9999"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Alice|Andreas|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Christopher|Daniel|"
    "David|Elizabeth|Emily|Emma|Francisco|François|George|Hans|Isabel|James|Jane|Jean|Jennifer|"
    "Jessica|John|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Lisa|Manuel|Maria|María|Marie|"
    "Mary|Matthew|Michael|Michel|Mohammed|Monika|Nathalie|Patricia|Paul|Peter|Pierre|Priya|"
    "Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William"
)
STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
# Words in the names of places, organisations and documents, and determiners that start such names.
IMPERSONAL_WORDS = (
    "Airport|Association|Bank|Center|Centre|City|College|Company|Corporation|County|Department|"
    "Foundation|Group|Hospital|Hotel|Inc|Institute|Island|License|Ltd|Museum|Office|Policy|River|"
    "School|Services?|Support|Team|Town|University"
)
DETERMINERS = "the|a|an|our|your|their|this"

# Context keywords that precede each kind of PII, and keywords that precede non-PII values.
EMAIL_CUES = "e-?mail|mail|mailto|contact|write to|courriel|correo"
IP_CUES = "ip|address|host|server|client|login from"
CARD_CUES = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
SSN_CUES = "ssn|social security"
SECRET_CUES = "token|secret|password|passwd|key|apikey|bearer"
NAME_CUES = "mr|mrs|ms|dr|prof|dear|name|contact|signed|regards|herr|frau|madame|monsieur|señora?"
ADDRESS_CUES = "address|lives? at|living at|ship to|deliver to"
IMPERSONAL_CUES = (
    "version|release|build|order|invoice|isbn|sku|serial|commit|checksum|sha256|md5"
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret", "name", "address")

_NEVER_MATCH = "(?!)"
_NAME_WORD = r"\p{Lu}\p{Ll}++"
_OCTET = "(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)|0++)"


@dataclass(frozen=True)
class DetectionRule:
    """The candidate regex and labeling function patterns for one kind of PII.

    `pattern` runs only on texts that contain one of `needs`. The pattern labeler votes negative if
    a span does not match `strict`, and positive if it does and the format is `distinctive`.
    The gazetteer labeler votes positive on a `listed` match and negative on a `harmless` match.
    The context labeler votes positive after `cues` and negative after `counter_cues`. Strict
    matches of a `base` rule are always treated as PII, regardless of the classifier's score.
    """

    kind: str
    needs: tuple[str, ...]
    pattern: str
    strict: str
    cues: str
    listed: str = _NEVER_MATCH
    harmless: str = _NEVER_MATCH
    counter_cues: str = IMPERSONAL_CUES
    base: bool = False
    distinctive: bool = True


_DIGITS = tuple("0123456789")

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on any text.
RULES = (
    DetectionRule(
        "email",
        ("@",),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=".+",
        listed=rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$",
        cues=EMAIL_CUES,
        base=True,
    ),
    DetectionRule(
        "ip",
        _DIGITS,
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        strict=rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        listed=rf"^(?:{PRIVATE_NETWORKS})\.",
        cues=IP_CUES,
        base=True,
    ),
    DetectionRule(
        "card",
        _DIGITS,
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        strict=r"(?:[\x20-]?[0-9]){12,19}",
        listed=f"^(?:{CARD_ISSUER_PREFIXES})",
        cues=CARD_CUES,
        base=True,
    ),
    DetectionRule(
        "phone",
        ("+",),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        strict="(?:[^0-9]*+[0-9]){9,15}",
        listed=rf"^\+(?:{DIALLING_CODES})[ (.-]",
        cues=PHONE_CUES,
        base=True,
    ),
    DetectionRule(
        "email",
        ("[at]", "(at)"),
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        strict=".+[^A-Za-z0-9][A-Za-z]{2,12}",
        listed=rf"(?i)\b(?:{TOP_LEVEL_DOMAINS})$",
        cues=EMAIL_CUES,
    ),
    DetectionRule(
        "phone",
        _DIGITS,
        r"(?=[(0-9])(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}\b",
        strict="(?:[^0-9]*+[0-9]){10,12}",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)\b",
        cues=PHONE_CUES,
        distinctive=False,
    ),
    DetectionRule(
        "ssn",
        _DIGITS,
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        strict="(?!000|666|9)...-(?!00)..-(?!0000)....",
        harmless=SAMPLE_SSNS,
        cues=SSN_CUES,
    ),
    DetectionRule(
        "secret",
        _DIGITS,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        strict=r"(?=.*?[A-Za-z])[\w-]{20,256}",
        listed=f"^(?:{KEY_PREFIXES})",
        cues=SECRET_CUES,
        distinctive=False,
    ),
    DetectionRule(
        "name",
        (" ",),
        rf"(?={_NAME_WORD} \p{{Lu}})(?<!\p{{L}})(?!(?iu:{NAME_CUES}) )"
        rf"{_NAME_WORD}(?: {_NAME_WORD})++",
        strict=r"(\S++) (?!\1\b)\S++(?: \S++)?",
        listed=f"(?:^| )(?:{GIVEN_NAMES}) ",
        harmless=f"^(?i:{DETERMINERS}) | (?:{IMPERSONAL_WORDS})$",
        cues=NAME_CUES,
        counter_cues=f"{IMPERSONAL_CUES}|in|{DETERMINERS}",
        distinctive=False,
    ),
    DetectionRule(
        "address",
        _DIGITS,
        rf"[1-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_NAME_WORD}){{2,4}}+",
        strict=".{8,60}",
        listed=f" (?:{STREET_WORDS})$",
        cues=ADDRESS_CUES,
        distinctive=False,
    ),
)

VOTE_COLUMNS = ("pattern_vote", "gazetteer_vote", "context_vote")
SHAPE_COLUMNS = ("is_quoted", "is_value", "is_glued", "is_grouped")
EVIDENCE_COLUMNS = (*VOTE_COLUMNS, *SHAPE_COLUMNS)

# Prior on each labeler's accuracy, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_RIDGE_PENALTY = 0.02
_CONTEXT_CHARS = 40

# Feature hash buckets per rule. This bounds the size of the feature weight table.
_N_HASH_BUCKETS = 1 << 18
_N_FEATURES = 6

# Sample weight of a span with no votes. Each bucket is also smoothed with one span labeled 0.5.
_UNVOTED_SHARE = 0.25


def find_personal_data(docs: DataFrame, min_probability: float = 0.7) -> DataFrame:
    """Return one row per PII span in the full texts of `docs` (doc_id, text).

    The result has doc_id, a `fingerprint` that distinguishes rows with duplicate or null ids, the
    kind, `start` and `end` offsets in both code points and UTF-8 bytes, a `base` flag, the
    classifier's `probability`, and a `nested` flag for spans contained in another. Base spans are
    always returned; others only if they reach `min_probability` and are not nested.

    Null and empty texts have no spans. Spans from duplicate rows are deduplicated for both training
    and output. Other columns are ignored, and empty input gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    candidates = _label_candidate_spans(docs).checkpoint()

    # Safe to collect: votes are ternary and the rest binary, so each rule has under 1,000 rows.
    evidence_counts = (
        candidates.groupBy("rule", F.col("base").cast("int"), *EVIDENCE_COLUMNS)
        .count()
        .collect()
    )
    evidence_counts = np.array(sorted(evidence_counts), float).reshape(
        -1, len(EVIDENCE_COLUMNS) + 3
    )
    classifier_weights, labeler_weights = [], []
    for rule_index in range(len(RULES)):
        rule_values = evidence_counts[evidence_counts[:, 0] == rule_index]
        is_base = rule_values[:, 1] == 1
        evidence = rule_values[:, 2:-1]
        counts = rule_values[:, -1]
        accuracies, labels = estimate_reliabilities(
            evidence[:, : len(VOTE_COLUMNS)], counts, is_base
        )
        labeler_weights.append(F.lit(np.log(accuracies / (1 - accuracies)).tolist()))
        classifier_weights.append(
            F.lit(train_classifier(evidence, labels, counts).tolist())
        )

    rule_values = F.array(*labeler_weights)[F.col("rule")]
    soft_label = _sigmoid(
        sum(rule_values[i] * F.col(name) for i, name in enumerate(VOTE_COLUMNS))
    )
    feature_weights = _fit_feature_weights(candidates.withColumn("label", soft_label))
    scored_candidates = (
        candidates.withColumn("cell", F.explode_outer("cells"))
        .join(F.broadcast(feature_weights), "cell", "left")
        .groupBy(*candidates.drop("cells").columns)
        .agg(F.zeroifnull(F.sum("weight")).alias("wording"))
    )

    rule_values = F.array(*classifier_weights)[F.col("rule")]
    log_odds = rule_values[0] + sum(
        rule_values[i] * F.col(name) for i, name in enumerate(EVIDENCE_COLUMNS, 1)
    )
    preceding_window = (
        Window.partitionBy("doc_id", "fingerprint")
        .orderBy("start", F.desc("end"), F.desc("base"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scored_candidates.withColumn(
            "probability", _sigmoid(log_odds + F.col("wording"))
        )
        .where(F.col("base") | (F.col("probability") >= min_probability))
        .withColumn(
            "nested",
            F.col("end") <= F.coalesce(F.max("end").over(preceding_window), F.lit(0)),
        )
        .where(F.col("base") | ~F.col("nested"))
        .withColumn("kind", F.lit([rule.kind for rule in RULES])[F.col("rule")])
        .drop("rule", "wording", *EVIDENCE_COLUMNS)
    )


def redact_personal_data(docs: DataFrame, min_probability: float = 0.7) -> DataFrame:
    """Replace each PII span in `docs` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Texts without PII, including nulls, are unchanged.
    """
    spans = (
        find_personal_data(docs, min_probability).where(~F.col("nested")).checkpoint()
    )
    spans_by_doc = spans.groupBy(F.struct("doc_id", "fingerprint").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("start_byte", "end_byte", "kind"))).alias(
            "spans"
        )
    )
    if spans.count() <= MAX_BROADCAST_ROWS:
        spans_by_doc = F.broadcast(spans_by_doc)

    def redact_text(text_bytes: Column) -> Column:
        """Replace spans by byte offset, since slicing a string would rescan it from the start."""

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(
                F.get(spans_by_doc.spans, index - 1).end_byte, F.lit(0)
            )
            gap = text_bytes.substr(prev_end + 1, span.start_byte - prev_end).cast(
                "string"
            )
            return F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]"))

        suffix = text_bytes.substr(
            F.element_at(spans_by_doc.spans, -1).end_byte + 1, F.length(text_bytes)
        )
        return F.concat(
            F.array_join(F.transform(spans_by_doc.spans, redact_segment), ""),
            suffix.cast("string"),
        )

    # Bind the text as a lambda argument so it is cast to binary only once.
    redacted = F.transform(
        F.array(F.make_valid_utf8(docs.text).cast("binary")), redact_text
    )[0]
    text = (
        F.when(spans_by_doc.spans.isNull(), docs.text).otherwise(redacted).alias("text")
    )
    join_condition = F.struct(docs.doc_id, F.xxhash64(docs.text)) == spans_by_doc.row
    return docs.join(spans_by_doc, join_condition, "left").select(
        *(text if name == "text" else docs[f"`{name}`"] for name in docs.columns)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_feature_weights(labeled_spans: DataFrame) -> DataFrame:
    """Fit naive Bayes on soft labels and return each hashed feature's log odds as (cell, weight).

    Duplicate spans with the same context count once. Every feature's log odds include its rule's
    prior, which must count only once per span, so each feature keeps only a fraction of that prior.
    """
    has_vote = sum(F.abs(name) for name in VOTE_COLUMNS) > 0
    sample_weight = F.when(has_vote, 1.0).otherwise(_UNVOTED_SHARE)
    label = F.col("label")
    bucket_counts = (
        labeled_spans.select("rule", "cells", sample_weight.alias("share"), label)
        .distinct()
        .withColumn("cell", F.explode("cells"))
        .groupBy("rule", "cell")
        .agg(F.sum(F.col("share") * label), F.sum(F.col("share") * (1 - label)))
        .toDF("rule", "cell", "n_for", "n_against")
    )
    rule_window = Window.partitionBy("rule")
    zero = F.lit(0.0)
    prior_log_odds = F.log(
        F.sum("n_for").over(rule_window) / F.sum("n_against").over(rule_window)
    )
    log_odds = F.log((F.col("n_for") + 0.5) / (F.col("n_against") + 0.5))
    prior_term = F.least(
        F.greatest(log_odds, F.least(prior_log_odds, zero)),
        F.greatest(prior_log_odds, zero),
    )
    weight = log_odds - prior_term + prior_term / _N_FEATURES
    return bucket_counts.select("cell", weight.alias("weight")).where(
        F.col("weight") != 0
    )


def _hashed_features(value: Column, before: Column, after: Column) -> Column:
    """Return the hash buckets of a span's first and last tokens, shape and context words."""
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}++", "a"), "[0-9]", "9")
    features = [
        F.regexp_substr(value, F.lit(r"[\p{L}0-9]++")),
        F.substring_index(value, " ", -1),
        F.when(value.rlike("[0-9]"), shape),
        F.lower(F.regexp_substr(before, F.lit(r"\p{L}++[ ,:=]++\z"))),
        F.lower(F.regexp_substr(before, F.lit(r"\p{L}++ \p{L}++[ ,:=]++\z"))),
        F.lower(F.regexp_substr(after, F.lit(r"^[ ,']++\p{L}++"))),
    ]
    rule_offset = F.col("rule").cast("long") * _N_HASH_BUCKETS
    buckets = F.transform(
        F.array(*features),
        lambda feature, i: F.when(
            feature.isNotNull(),
            rule_offset + F.pmod(F.xxhash64(i, feature), _N_HASH_BUCKETS),
        ),
    )
    return F.array_compact(buckets)


def _label_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return every rule's matches with their offsets, votes, hashed features and shape features."""
    text, value, before, after = map(F.col, ("text", "value", "before", "after"))

    def extract_matches(rule: DetectionRule) -> Column:
        if rule.needs == _DIGITS:
            passes_prefilter = F.col("has_digit")
        else:
            passes_prefilter = F.array_contains(
                F.array(*map(text.contains, rule.needs)), True
            )
        return F.when(
            passes_prefilter, F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        )

    def with_gaps(rule: DetectionRule, values: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        return F.when(
            F.size(values) > 0, F.struct(values.alias("values"), gaps.alias("gaps"))
        )

    matches_by_rule = [
        with_gaps(rule, F.col(f"values_{i}")) for i, rule in enumerate(RULES)
    ]
    matches_with_context = F.arrays_zip(
        F.col("found.values").alias("value"),
        F.slice("found.gaps", 1, F.size("found.values")).alias("gap"),
        F.slice("found.gaps", 2, F.size("found.values")).alias("next_gap"),
    )
    matches = (
        docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), text)
        .withColumn("text", F.make_valid_utf8(text))
        .withColumn("has_digit", text.rlike("[0-9]"))
        .withColumns(
            {f"values_{i}": extract_matches(rule) for i, rule in enumerate(RULES)}
        )
        .select(
            "doc_id",
            "fingerprint",
            F.posexplode(F.array(*matches_by_rule)).alias("rule", "found"),
        )
        .select(
            "doc_id",
            "fingerprint",
            "rule",
            F.posexplode(matches_with_context).alias("index", "match"),
        )
        .select("doc_id", "fingerprint", "rule", "index", "match.*")
        .withColumn("before", F.right("gap", F.lit(_CONTEXT_CHARS)))
        .withColumn("after", F.left("next_gap", F.lit(_CONTEXT_CHARS)))
    )

    def dispatch_by_rule(build_expr) -> Column:
        cases = [
            F.when(F.col("rule") == i, build_expr(rule)) for i, rule in enumerate(RULES)
        ]
        return F.coalesce(*cases)

    def is_strict_match(rule: DetectionRule) -> Column:
        is_match = value.rlike(rf"\A(?:{rule.strict})\z")
        return is_match & _passes_luhn(value) if rule.kind == "card" else is_match

    def is_preceded_by(cues: str) -> Column:
        fillers = r"(?:[\W_]{1,3}(?:address|number|no|is|at|on|me|us)){0,3}"
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){fillers}[\W_]{{1,5}}\z")

    def get_gazetteer_vote(rule: DetectionRule) -> Column:
        return (
            F.when(value.rlike(rule.harmless), -1)
            .when(value.rlike(rule.listed), 1)
            .otherwise(0)
        )

    def get_context_vote(rule: DetectionRule) -> Column:
        return is_preceded_by(rule.cues).cast("int") - is_preceded_by(
            rule.counter_cues
        ).cast("int")

    strict_match_vote = dispatch_by_rule(lambda rule: F.lit(int(rule.distinctive)))
    is_base = F.col("is_strict") & dispatch_by_rule(lambda rule: F.lit(rule.base))
    evidence = {
        "base": is_base,
        "cells": F.when(~is_base, _hashed_features(value, before, after)),
        "pattern_vote": F.when(F.col("is_strict"), strict_match_vote).otherwise(-1),
        "gazetteer_vote": dispatch_by_rule(get_gazetteer_vote),
        "context_vote": dispatch_by_rule(get_context_vote),
        "is_quoted": (before.rlike("[\"'<(]\\z") & after.rlike("^[\"'>)]")).cast("int"),
        "is_value": before.rlike("[:=] ?[\"']?\\z").cast("int"),
        "is_glued": (before.rlike(r"\w[./-]?\z") | after.rlike(r"^[./-]?\w")).cast(
            "int"
        ),
        "is_grouped": value.rlike("[ -]").cast("int"),
    }
    lengths = {
        "n_chars": F.length(value),
        "n_bytes": F.octet_length(value),
        "gap_chars": F.length("gap"),
        "gap_bytes": F.octet_length("gap"),
    }

    # Matches and gaps alternate, so a match's end offset is the running sum of their lengths.
    # This shuffles only numbers, not text.
    running_window = Window.partitionBy("doc_id", "fingerprint", "rule").orderBy(
        "index"
    )
    end = F.sum(F.col("gap_chars") + F.col("n_chars")).over(running_window).cast("int")
    end_byte = (
        F.sum(F.col("gap_bytes") + F.col("n_bytes")).over(running_window).cast("int")
    )
    return (
        matches.withColumn("is_strict", dispatch_by_rule(is_strict_match))
        .withColumns(evidence | lengths)
        .select("doc_id", "fingerprint", "rule", "index", *evidence, *lengths)
        .distinct()
        .withColumns({"start": end - F.col("n_chars"), "end": end})
        .withColumns({"start_byte": end_byte - F.col("n_bytes"), "end_byte": end_byte})
        .drop("index", *lengths)
    )


def _passes_luhn(number: Column) -> Column:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum is 0 mod 10."""
    digits = F.reverse(
        F.regexp_extract_all(number, F.lit("[0-9]"), 0).cast("array<int>")
    )
    terms = F.transform(digits, lambda digit, i: digit * (i % 2 + 1))
    digit_sums = F.transform(
        terms, lambda term: F.when(term > 9, term - 9).otherwise(term)
    )
    return F.aggregate(digit_sums, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each row of `votes` using EM.

    A vote is 1, -1 or 0 (abstain), and `counts` is the number of spans per row. Rows flagged by
    `is_known` are fixed as positives. Assumes that labelers make independent errors and are no
    worse than chance.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    n_votes = counts @ (votes != 0)
    for _ in range(500):
        odds = np.exp(votes @ np.log(accuracies / (1 - accuracies)))
        labels = np.where(is_known, 1.0, odds / (1 + odds))
        n_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        new_accuracies = np.clip(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), 0.5, 0.999
        )
        if np.allclose(new_accuracies, accuracies, rtol=0, atol=1e-7):
            break
        accuracies = new_accuracies
    return accuracies, labels


def train_classifier(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on soft labels by Newton's method; return intercept and weights."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base span counts, a SHA-256 of its base spans, and all its spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_order, "end", "kind", "base"))
    )
    spans_by_doc = (
        find_personal_data(docs)
        .groupBy(F.struct("doc_id", "fingerprint").alias("row"))
        .agg(sorted_spans.alias("spans"))
    )

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    spans = F.coalesce("spans", F.array())
    base_spans = F.filter(spans, lambda span: span.base)
    counts = [
        F.size(F.filter(base_spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    return (
        docs.select(
            F.struct("doc_id", F.xxhash64("text").alias("fingerprint")).alias("row")
        )
        .join(spans_by_doc, "row", "left")
        .select(
            "row.doc_id",
            *counts,
            F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(spans).alias("spans"),
        )
    )
