"""Secrets in texts: long tokens, of which a random forest removes the false findings.

Every run of at least 16 token characters with a digit is a candidate, and so is
every key in a provider's known format, and whatever is assigned to the name of a
credential: in quotes up to the closing one, else up to white space. A forest of
decision trees judges it by its length, how its characters change and vary, how
much of it is made of common words or of words that stand for a secret still to
come, the path of the document, and the words beside it.

The forest learns from labelled findings. Where no one has labelled any, it learns
from :func:`made_findings`: random values against placeholders, references,
numbers and words, in the same places of made-up lines.
"""

from __future__ import annotations

from functools import cache

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import column, documents, settled, unused
from keelson.session import scratch_path

# Keys that their first characters give away, and signed web tokens.
KNOWN_KEY = (
    r"(?:A[KS]IA[A-Z0-9]{16}|AIza[\w\-]{35}|gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w\-]{20,}|npm_[A-Za-z0-9]{36}"
    r"|hf_[A-Za-z0-9]{30,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-(?=[A-Za-z_\-]*[0-9])[\w\-]{20,}|xox[abeoprs]-[A-Za-z0-9\-]{10,}"
    r"|SG\.[\w\-]{16,}\.[\w\-]{16,}|eyJ[\w\-]{8,}\.[\w\-]{8,}\.[\w\-]*)(?![A-Za-z0-9])"
)
# An equals sign parts a name from its value, unless it pads the end of a token.
TOKEN = r"(?<![\w+/\-])(?=[A-Za-z_+/\-]*+[0-9])[\w+/\-]{16,}+(?:={1,2}(?![\w+/=\-\"'`]))?"
# Words that announce a credential; not tokenizers, secretaries and authors.
CREDENTIAL_NAME = (
    r"(?i:token(?!i[sz])|secret(?!ar)|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz]))|bearer)"
)
PASSWORD_NAME = r"(?i:passw|passphrase|pwd)"
SCHEME = r"(?i:bearer|basic|digest|token)[ \t]{1,3}"
# What stands between a name and its value: the rest of the name, perhaps a type, and the sign.
SIGN = rf"""[\w.\-]{{0,40}}["'`\]]{{0,2}}[ \t]{{0,20}}(?::[ \t]?\w{{1,20}}[ \t]{{0,3}})?(?:={{1,3}}>?|:=?)[ \t]{{0,20}}(?:{SCHEME})?[a-z]?["'`]?"""
QUOTED = r"""(?<=")(?:[^"\\\r\n]|\\.)++(?=")|(?<=')(?:[^'\\\r\n]|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"""
UNQUOTED = rf"""(?<![a-z])(?!{SCHEME}|[=:>]|\w{{1,20}}[ \t]{{0,3}}=[ \t]{{0,20}}["'`])[^\s"'`]*[^\s"'`,;.)\]}}>]"""
# What comes before the name only saves time: few places have a sign just before them, or a scheme.
ASSIGNED_VALUE = (
    r"""(?:(?<=[=:>"'`])|(?<=[ \t])(?:(?<=[=:> \t][ \t])|(?<=(?i:arer|asic|gest|oken)[ \t])))"""
    rf"(?<={CREDENTIAL_NAME}{SIGN})(?:{QUOTED}|{UNQUOTED})"
)
CANDIDATE = rf"(?<![\w+/\-])(?:{ASSIGNED_VALUE}|(?=[\w+/\-]{{15}}|SG\.|eyJ)(?:{KNOWN_KEY}|{TOKEN}))"
ASSIGNED = r"""(=|:|=>)\s*["'`]?$"""
BEARER = r"(?i)\b(bearer|authorization[\"'`]?\s*[:=]\s*[\"'`]?\w+)\s+$"
# Code that fetches a value, and marks that stand for one.
REFERENCE = r"^([A-Za-z_]\w*(\.[A-Za-z_]\w*)*[(\[].*|[A-Za-z_]+(\.[A-Za-z_]+)+|\$[A-Z({].*|[<{%*].*)$"
# What placeholders are made of.
PLACEHOLDER = (
    "(?i:change|replace|insert|your|example|sample|dummy|fake|test|demo|placeholder|default|todo|none|null|password|passwd|secret|token"
    "|credential|api|key|value|here|this|user|admin|foo|bar|x{3,}|0{4,}|1234567890|123456|12345|1234|me$)"
)
EXAMPLE_PATH = r"(?i)(test|example|sample|mock|fixture|demo)"
# How far before a value its name may begin, and how near a credential's name tells something without a sign.
CONTEXT_CHARS = 160
NEAR_CHARS = 40
# Secrets from this length on are removed wherever they stand; shorter ones could be part of other words.
UNMISTAKABLE = 8
# A letter run is a common word if it makes up this share of all words of the texts.
COMMON_SHARE = 1e-5
# Most labelled findings that the forest learns from.
TRAINING_ROWS = 20_000
FEATURES = (
    "length", "transitions", "dictionary", "path_depth", "path_example", "names_credential", "assigned", "quoted", "set",
    "names_password", "bearer", "known_key", "reference", "number", "placeholder", "variety",
)
MADE_ROWS = 10_000
REDACTED = "[secret]"


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """Every candidate: doc_id, start (in characters, from 0), value, and its features but for the dictionary's.

    Null text has none. ``path`` may be missing; it then tells nothing.
    """
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    path_column = column(path).cast("string") if path and path in docs.columns else F.lit(None).cast("string")
    found = docs.select(
        column(doc_id).alias("doc_id"), F.coalesce(path_column, F.lit("")).alias("path"),
        F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(body, CANDIDATE, -1).alias("gaps"),
    ).where(F.size("found") > 0)
    starts = F.expr(
        "aggregate(zip_with(gaps, found, (g, f) -> named_struct('g', length(g), 'f', coalesce(length(f), 0))),"
        " named_struct('at', 0, 'starts', CAST(array() AS ARRAY<INT>)),"
        " (a, x) -> named_struct('at', a.at + x.g + x.f, 'starts', concat(a.starts, array(a.at + x.g))), a -> a.starts)"
    )
    pieces = F.expr(
        "transform(sequence(0, size(found) - 1), n -> named_struct('start', starts[n], 'value', found[n],"
        # The name of a value can itself be a candidate, so the one before belongs to the context.
        f" 'before', right(concat(coalesce(right(get(gaps, n - 1), {CONTEXT_CHARS}), ''), coalesce(right(get(found, n - 1), {CONTEXT_CHARS}), ''),"
        f" right(gaps[n], {CONTEXT_CHARS})), {CONTEXT_CHARS}),"
        f" 'after', left(gaps[n + 1], {CONTEXT_CHARS})))"
    )
    one = found.withColumn("starts", starts).withColumn("pieces", pieces).select("doc_id", "path", F.inline("pieces"))
    before, after = F.col("before"), F.col("after")
    kinds = F.col("value")
    for run, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), (r"[_+/=\-]+", "-")):
        kinds = F.regexp_replace(kinds, run, sign)
    flag = lambda condition: condition.cast("double")
    return one.select(
        "doc_id", "start", "value",
        F.length("value").cast("double").alias("length"),
        ((F.length(kinds) - 1) / F.length("value")).alias("transitions"),
        F.size(F.split("path", "/")).cast("double").alias("path_depth"),
        flag(F.col("path").rlike(EXAMPLE_PATH)).alias("path_example"),
        flag(F.right(before, F.lit(NEAR_CHARS)).rlike(CREDENTIAL_NAME)).alias("names_credential"),
        flag(before.rlike(ASSIGNED)).alias("assigned"),
        flag(after.rlike("^[\"'`]")).alias("quoted"),
        flag(before.rlike(f"{CREDENTIAL_NAME}{SIGN}$")).alias("set"),
        flag(before.rlike(f"{PASSWORD_NAME}{SIGN}$")).alias("names_password"),
        flag(before.rlike(BEARER)).alias("bearer"),
        flag(F.col("value").rlike(f"^{KNOWN_KEY}$")).alias("known_key"),
        flag(~after.rlike("^[\"'`]") & F.col("value").rlike(REFERENCE)).alias("reference"),
        flag(F.col("value").rlike("^[0-9.,]+$")).alias("number"),
        (1 - F.length(F.regexp_replace("value", PLACEHOLDER, "")) / F.length("value")).alias("placeholder"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(16))).alias("variety"),
    )


def add_dictionary(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with ``dictionary``, the share of each value that common words of ``docs`` cover.

    ``found`` holds all candidates of ``docs``; letters within them are no words.
    """
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    words = lambda frame, name, sign: frame.select(F.explode(F.split(F.lower(column(name)), "[^a-z]+")).alias("word"), F.lit(sign).alias("n"))
    counted = words(docs, text, 1).union(words(found, "value", -1)).where(F.length("word") >= 3)
    counted = settled(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.where(F.col("n") >= COMMON_SHARE * total).select("word")
    covered = parts.join(common, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "value", "left").withColumn("dictionary", F.coalesce("covered", F.lit(0)) / F.col("length")).drop("covered")


# Made-up lines in which a value is a credential, and lines in which it is something else.
TELLING_LINES = (
    'password = "{}"', 'token = "{}"', 'api_key: "{}"', '"password": "{}", "x": 1', "db_password: '{}'", 'password: str = "{}"', 'prod_secret_key = "{}"',
    "API_KEY={}", "api_key: {} and more", "PASSWORD={} run", "secret={}", "token: {}", "export AUTH_TOKEN={}", "Authorization: Bearer {}",
)
OTHER_LINES = ("build {} done", "merged commit {} today", 'id = "{}"', "checksum: {}", "Paid with {} today", "see file {} there", 'name: "{}"', "({})")
PLACEHOLDERS = (
    "changeme", "change-me-please", "your_api_key", "YOUR-TOKEN-HERE", "example-token-123456", "test_password_1234", "xxxxxxxxxxxxxxxx", "0000000000000000",
    "00000000-0000-0000-0000-000000000000", "1234567890123456", "insert_key_here", "dummy-secret-0001", "placeholder", "password", "secret123456", "aaaaaaaaaaaaaaaa1",
)
REFERENCES = ("get_password(1)", "os.environ[0]", "settings.token", "${SECRET}", "<token>", "config.auth.key", "{{ secret }}", "load_key(path)")


def made_findings(spark: SparkSession, rows: int = MADE_ROWS) -> DataFrame:
    """Labelled findings in made-up lines: a random value is a secret if its line tells so, or if it has a provider's form."""
    number = lambda part: F.pmod(F.xxhash64("doc_id", F.lit(part)), F.lit(1 << 20))
    pick = lambda options, part: F.element_at(F.array(*map(F.lit, options)), (F.pmod(number(part), F.lit(len(options))) + 1).cast("int"))
    hexes = F.sha2(F.col("doc_id").cast("string"), 256)
    letters, digits = F.translate(hexes, "0123456789", "ghjkmnpqrs"), F.translate(hexes, "abcdef", "135790")
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=]", "")
    size = lambda least, spread: (F.pmod(number("size"), F.lit(spread)) + least).cast("int")
    cut = lambda value, least, spread: F.substring(value, F.lit(1), size(least, spread))
    # (value, may be a secret, share of common words in it)
    kinds = [
        (cut(mixed, 16, 25), 1, 0), (cut(hexes, 24, 40), 1, 0), (cut(letters, 12, 30), 1, 0), (F.concat(cut(letters, 4, 5), F.substring(digits, 1, 2)), 1, 0),
        (F.concat(cut(letters, 1, 3), F.lit("@"), F.substring(mixed, 1, 4), F.lit("#"), F.substring(digits, 1, 1)), 1, 0),
        (F.concat(cut(letters, 5, 3), F.substring(digits, 1, 1)), 1, 0.5), (F.concat(F.substring(mixed, 1, 22), F.lit("==")), 1, 0),
        (F.concat(cut(letters, 8, 6), letters, F.substring(digits, 1, 1)), 1, 0),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), 2, 0),
        (F.concat(F.lit("eyJ"), F.substring(mixed, 1, 14), F.lit(".eyJ"), cut(mixed, 12, 20), F.lit("."), F.substring(letters, 1, 16)), 2, 0),
        (pick(PLACEHOLDERS, "value"), 0, 0), (pick(PLACEHOLDERS, "value"), 0, 0.9), (pick(REFERENCES, "value"), 0, 0.2), (cut(digits, 1, 6), 0, 0),
        (cut(letters, 2, 9), 0, 1), (cut(letters, 2, 9), 0, 1),
    ]
    value = F.element_at(F.array(*(F.struct(v.alias("value"), F.lit(s).alias("secret"), F.lit(float(d)).alias("words")) for v, s, d in kinds)),
                         (F.pmod(number("kind"), F.lit(len(kinds))) + 1).cast("int"))
    telling = F.pmod(number("line"), F.lit(3)) > 0
    made = spark.range(rows).withColumnRenamed("id", "doc_id").withColumn("made", value).withColumn("telling", telling)
    line = F.when(F.col("telling"), pick(TELLING_LINES, "text")).otherwise(pick(OTHER_LINES, "text"))
    made = made.select("doc_id", F.replace(line, F.lit("{}"), F.col("made.value")).alias("text"), F.col("made.value").alias("made_value"), F.col("made.words").alias("dictionary"),
                       ((F.col("made.secret") == 2) | (F.col("made.secret") == 1) & F.col("telling")).cast("double").alias("label"))
    made = settled(made)
    found = candidates(made, path=None).withColumnRenamed("doc_id", "id")
    return found.join(made, (F.col("id") == F.col("doc_id")) & F.col("value").contains(F.col("made_value"))).select("value", *FEATURES, "label")


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def train(labelled: DataFrame, label: str = "label", most_rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """A forest from findings with a 0/1 ``label``, or None unless they hold both kinds.

    Of more than ``most_rows`` findings, those with certain hashes of the value are used.
    """
    kinds = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not {0, 1} <= set(kinds):
        return None
    share = -(-sum(kinds.values()) // most_rows)
    rows = labelled.where(F.pmod(F.xxhash64("value"), F.lit(share)) == 0)
    if rows.select(label).distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=24, maxDepth=9, seed=1)
    # Read back from storage, the forest no longer holds its training summary, and with it the session.
    path = scratch_path(labelled.sparkSession, "forest")
    forest.fit(_vectors(rows)).save(path)
    return RandomForestClassificationModel.load(path)


@cache
def built_in_forest(spark: SparkSession) -> RandomForestClassificationModel:
    """The forest that made-up findings give, trained once in a session."""
    return train(settled(made_findings(spark)))


def find_secrets(
    docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", path: str | None = "source"
) -> DataFrame:
    """The candidates that the forest takes for secrets: doc_id, start, length, value, score.

    ``labelled`` holds findings with all ``FEATURES`` and a 0/1 ``label``. Without
    it, or with labels of one kind only, the forest learns from made-up findings.
    """
    found = settled(add_dictionary(settled(candidates(docs, doc_id, text, path)), docs, text))
    model = None if labelled is None else train(labelled)
    model = model or built_in_forest(docs.sparkSession)
    scored = model.transform(_vectors(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "start", F.col("length").cast("int").alias("length"), "value", "score")


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """All rows of ``docs``, with ``REDACTED`` in place of each secret; ``n_chars``, if there, follows the text.

    A secret is removed wherever it stands in the documents of the same id; one
    that is short or all letters, only where it stands as a value.
    """
    owner, values = unused(docs, "owner"), unused(docs, "secrets")
    found = find_secrets(docs, None, doc_id, text, path).groupBy(F.col("doc_id").alias(owner))
    # Longest first, so that no secret is cut by one that it contains.
    ordered = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("n"), "value"))))["value"]
    rows = docs.join(settled(found.agg(ordered.alias(values))), column(doc_id).eqNullSafe(F.col(owner)), "left")
    body = column(text)
    kept = lambda value: F.when(F.array_contains(values, value), F.lit(REDACTED)).otherwise(F.coalesce(value, F.lit("")))
    pieces = F.zip_with(F.split(body, CANDIDATE, -1), F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)), lambda gap, value: F.concat(gap, kept(value)))
    unmistakable = F.filter(values, lambda x: (F.length(x) >= UNMISTAKABLE) & x.rlike("[A-Za-z]") & x.rlike("[^A-Za-z]") | x.rlike(f"^{TOKEN}$"))
    clean = F.aggregate(unmistakable, F.array_join(pieces, ""), lambda t, x: F.replace(t, x, F.lit(REDACTED)))
    rows = rows.withColumn(text, F.when(F.col(values).isNull(), body).otherwise(clean))
    if "n_chars" in docs.columns:
        length = F.length(column(text)).cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col(values).isNotNull(), length).otherwise(F.col("n_chars")))
    return rows.select(*map(column, docs.columns))


def secrets_in_documents(spark: SparkSession, source: str) -> DataFrame:
    """Secrets found in the stored documents."""
    return find_secrets(documents(spark, source))
