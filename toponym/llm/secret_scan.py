"""Find credentials in documents, with a random forest that removes false findings.

Candidates are long runs of letters, digits and ``_ + / = -`` that hold a digit or
begin as the keys of a known service do, values assigned to a name such as
``password``, and passwords in addresses.  Most are harmless: hashes, identifiers,
file names, numbers.  A random forest tells them apart by the candidate's length,
its characters and the changes between their classes, its beginning, the share of
it that common words of the documents cover, the path of the document, and the
words next to it.  It learns from labelled findings; ``example_findings``
makes a set of them for those who have none of their own.

Candidate search, features and scoring are Spark SQL and Spark ML, without Python
on the executors.  Every occurrence of a candidate is judged by the words next to
it; equal candidates of a text are one finding, with the highest score of them,
the place of that one (the first of equals), and the places of all.  Only these
places are redacted, so a word that is a password in one line stays a word elsewhere.

Texts are searched in pieces that end between words, so time grows in proportion to a
text's length.  Null and empty texts have no findings; repeated rows are scanned each,
other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toponym.llm.tables import saved

MIN_SCORE = 0.5
TREES = 40
# Most frequent words of four letters or more that count as dictionary words.
DICTIONARY_WORDS = 20_000
# Characters looked at before and after a candidate.
NEAR = 48
# Least length of the pieces that a text is searched in.
PIECE = 4_000

_SECRET_NAMES = "pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth|bearer"
_HARMLESS_NAMES = "commit|revision|sha-?[0-9]*|md5|checksum|digest|hash|uuid|guid|id|order|invoice|isbn|version|build|file|card|phone|see"
# How keys of widely used services begin.
_KEY_FORMS = "(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[oprsu]_[A-Za-z0-9]{30}|github_pat_|glpat-|xox[abeprs]-|[rs]k_(?:live|test)_|AIza[A-Za-z0-9_-]{35}"
_LONG = rf"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9]|{_KEY_FORMS})[A-Za-z0-9_+/=-]{{16,}}+"
_ASSIGNED = rf"(?i)(?:{_SECRET_NAMES})[\"']?\s{{0,4}}[=:]\s{{0,4}}[\"']?([^\s\"']+)"
# The password of an address such as postgres://user:password@host.
_USER = r"://[^\s/:@\"'<>]*:"
_IN_ADDRESS = rf"{_USER}([^\s/@\"'<>]+)(?=@)"
# What follows a secret's name where code declares, reads or describes it: types, states and stand-ins.
_DESCRIPTIONS = (
    "string|str|text|varchar|char|int|integer|number|bool|boolean|bytes|binary|object|array|list|any|type|value|field|input|null|none|nil|undefined|"
    "true|false|yes|no|on|off|required|optional|mandatory|hidden|empty|blank|missing|invalid|valid|incorrect|wrong|expired|disabled|enabled|default|unknown|"
    "reset|forgotten|changed|protected|encrypted|hashed|generated|not|is|was|the|a|an|your|this|must|should|please|see|same|new|old|current"
)
_STAND_IN = r"(?i)your|example|placeholder|change.?me|insert|replace|redacted|dummy|_here|todo|x{4,}|[*]{3,}|[.]{3}|^<.*>?$"
_CODE = r"^[$%&@]|[{(\[\]})]|->|::|^(?:os|self|this|process|env|config|settings)[.]"
_CHANGES = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"

FEATURES = (
    "length", "changes", "distinct", "digits", "upper", "lower", "beyond_hex", "slashes", "dictionary",
    "in_address", "in_test_path", "assigned", "quoted", "near_secret", "near_harmless",
    "key_form", "after_user", "attached", "letters_only", "description", "stand_in", "code",
)


def _occurrences(pattern: str, group: int) -> Column:
    """Every match of ``pattern`` in ``text``: the ``group`` that ends it and its last character's place."""
    text = F.col("text")
    parts = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
    ends = F.aggregate(parts, F.array().cast("array<int>"), lambda done, part: F.concat(done, F.array(last(done) + part)))
    # The text after the last match gives one end more than there are matches.
    return F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), ends, lambda value, end: F.struct(value.alias("finding"), end.alias("end")))


def _pieces(text: Column) -> Column:
    """``text`` cut after the white space that follows every ``PIECE`` characters."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+\S*+\s*+"), F.lit(0))


def _with_ends(pieces: Column) -> Column:
    """The pieces with the number of characters up to the end of each."""
    ends = F.aggregate(pieces, F.array(F.lit(0)), lambda done, piece: F.concat(done, F.array(F.element_at(done, -1) + F.length(piece))))
    return F.zip_with(pieces, F.slice(ends, 2, F.greatest(F.size(pieces), F.lit(0))), lambda piece, end: F.struct(piece.alias("piece"), end.alias("end")))


def candidates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Per occurrence of a candidate: its place, the text around it, and a number of its own for the ``row`` it is in."""
    source = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), _with_ends(_pieces(F.col(text).cast("string"))).alias("pieces")
    )
    # Each piece is read with the text around it; it owns the candidates that begin in it.
    nothing = F.array(F.struct(F.lit("").alias("piece"), F.lit(0).alias("end")))
    around = F.arrays_zip(F.concat(nothing, "pieces").alias("last"), F.col("pieces").alias("own"), F.slice("pieces", 2, F.greatest(F.size("pieces"), F.lit(0))).alias("next"))
    pieces = source.select("row", "doc_id", "path", F.explode(F.slice(around, 1, F.greatest(F.size("pieces"), F.lit(0)))).alias("p")).select(
        "row",
        "doc_id",
        "path",
        F.right("p.last.piece", F.lit(2 * NEAR)).alias("lead"),
        F.concat(F.right("p.last.piece", F.lit(2 * NEAR)), "p.own.piece", F.left(F.coalesce("p.next.piece", F.lit("")), F.lit(NEAR))).alias("text"),
        F.length("p.own.piece").alias("size"),
        (F.col("p.own.end") - F.length("p.own.piece")).alias("done"),
    )
    at = lambda c: c["end"] - F.length(c["finding"]) + 1
    around = lambda c: F.struct(
        c["finding"].alias("finding"),
        (F.col("done") + at(c) - F.length("lead")).cast("long").alias("at"),
        F.substring("text", F.greatest(F.lit(1), at(c) - NEAR), F.least(F.lit(NEAR), at(c) - 1)).alias("before"),
        F.substring("text", c["end"] + 1, F.lit(NEAR)).alias("after"),
    )
    own = lambda c: c["finding"].isNotNull() & (at(c) > F.length("lead")) & (at(c) <= F.length("lead") + F.col("size"))
    found = F.filter(F.concat(_occurrences(_LONG, 0), _occurrences(_ASSIGNED, 1), _occurrences(_IN_ADDRESS, 1)), own)
    return pieces.select("row", "doc_id", "path", F.explode(F.transform(found, around)).alias("c")).select("row", "doc_id", "path", "c.*")


def dictionary(documents: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> DataFrame:
    """The most frequent words of four to twelve ASCII letters, counted over all documents."""
    found = documents.select(F.explode(F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    return found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).select("word")


def _share(finding: Column, pattern: str) -> Column:
    return F.regexp_count(finding, F.lit(pattern)) / F.length(finding)


def with_features(findings: DataFrame, known_words: DataFrame) -> DataFrame:
    """Add the forest's features to rows with ``finding``, ``before``, ``after`` and ``path``."""
    finding, before = F.col("finding"), F.coalesce("before", F.lit(""))
    parts = findings.select("finding", F.explode(F.regexp_extract_all("finding", F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}"), F.lit(0))).alias("part")).distinct()
    covered = parts.join(F.broadcast(known_words), F.lower("part") == F.col("word")).groupBy("finding").agg(F.sum(F.length("part")).alias("covered"))
    flag = lambda c: c.cast("double")
    return findings.join(covered, "finding", "left").select(
        *findings.columns,
        F.length(finding).cast("double").alias("length"),
        _share(finding, _CHANGES).alias("changes"),
        (F.size(F.array_distinct(F.split(finding, ""))) / F.length(finding)).alias("distinct"),
        _share(finding, "[0-9]").alias("digits"),
        _share(finding, "[A-Z]").alias("upper"),
        _share(finding, "[a-z]").alias("lower"),
        _share(finding, "[g-zG-Z]").alias("beyond_hex"),
        _share(finding, "[/.]").alias("slashes"),
        F.least(F.coalesce(F.col("covered") / F.length(finding), F.lit(0.0)), F.lit(1.0)).alias("dictionary"),
        flag(before.rlike(r"(?:https?://|www\.|/|@)\S*$")).alias("in_address"),
        flag(F.coalesce(F.lower("path").rlike("test|example|sample|fixture|mock|vendor|[.]lock|changelog"), F.lit(False))).alias("in_test_path"),
        flag(before.rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(before.rlike("[\"']$")).alias("quoted"),
        flag(before.rlike(rf"(?i)(?:{_SECRET_NAMES})\W*$")).alias("near_secret"),
        flag(before.rlike(rf"(?i)\b(?:{_HARMLESS_NAMES})\W*$")).alias("near_harmless"),
        flag(finding.rlike(f"^(?:{_KEY_FORMS})")).alias("key_form"),
        flag(before.rlike(f"{_USER}$") & F.coalesce(F.col("after").startswith("@"), F.lit(False))).alias("after_user"),
        flag(before.rlike("[=:][\"']?$")).alias("attached"),
        flag(finding.rlike(r"^[A-Za-z]+[;,.]*$")).alias("letters_only"),
        flag(finding.rlike(rf"(?i)^(?:{_DESCRIPTIONS})\W*$")).alias("description"),
        flag(finding.rlike(_STAND_IN)).alias("stand_in"),
        flag(finding.rlike(_CODE)).alias("code"),
    )


def example_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Made-up labelled findings: ``finding``, ``before``, ``after``, ``path`` and ``is_secret``.

    Half are credentials in usual forms: most follow a name, others are keys that
    stand alone or passwords in addresses.  The other half are hashes, identifiers,
    numbers, addresses and names that look like them, and what else follows a secret's
    name: types, plain words, stand-ins, variables and calls.  No value is real.
    """
    # Every step is a column that the next ones read. As one expression, they would repeat each other many
    # times over, in more code than Spark can compile.
    key, letters, digits = F.col("key"), F.col("letters"), F.col("digits")
    keys = spark.range(rows).withColumn("key", F.sha2(F.concat(F.lit("example"), F.col("id").cast("string")), 512))
    keys = keys.withColumns({"letters": F.translate(F.base64(F.unhex(key)), "+/=\r\n", "xYz"), "digits": F.regexp_replace(key, "[a-f]", "")})

    def pick(salt: int, *options: Column | str) -> Column:
        listed = F.array(*(x if isinstance(x, Column) else F.lit(x) for x in options))
        return F.element_at(listed, (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))

    access_key = F.concat(F.lit("AKIA"), F.upper(F.left(letters, F.lit(16))))
    known = pick(
        8,
        access_key,
        F.concat(F.lit("ghp_"), F.left(letters, F.lit(36))),
        F.concat(F.lit("glpat-"), F.left(letters, F.lit(20))),
        F.concat(F.lit("xoxb-"), F.left(digits, F.lit(12)), F.lit("-"), F.left(letters, F.lit(24))),
        F.concat(F.lit("sk_live_"), F.left(letters, F.lit(24))),
    )
    password = pick(9, F.left(letters, F.lit(8)), F.left(letters, F.lit(16)), F.lower(F.left(letters, F.lit(6))), F.concat(F.lit("winter"), F.left(digits, F.lit(4))), F.lit("letmein"))
    secret = pick(
        1,
        F.left(key, F.lit(40)),
        F.left(key, F.lit(32)),
        F.left(letters, F.lit(40)),
        F.left(letters, F.lit(24)),
        F.left(letters, F.lit(12)),
        access_key,
        F.concat(F.lit("ghp_"), F.left(letters, F.lit(36))),
        *(F.concat(F.lit(x), F.left(digits, F.lit(4))) for x in ("winter", "admin", "deploy", "qwerty")),
        F.concat(F.left(letters, F.lit(3)), F.left(digits, F.lit(2))),
        *("letmein", "opensesame", "iloveyou"),
    )
    named = F.concat(
        pick(2, "the ", "use ", "\n", "export ", "", "// "),
        pick(3, "token", "TOKEN", "api_key", "secret", "password", "pwd", "access_key", "auth_token", "Bearer"),
        pick(4, ' = "', ': "', "=", ": ", " = '"),
    )
    harmless = pick(
        5,
        F.left(key, F.lit(40)),
        F.left(key, F.lit(64)),
        F.left(digits, F.lit(16)),
        F.left(digits, F.lit(20)),
        F.regexp_replace(F.left(key, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
        F.concat(F.lit("/articles/archive/"), F.left(digits, F.lit(6)), F.lit("/index")),
        F.concat(F.lit("report_final_version_"), F.left(digits, F.lit(3))),
        F.concat(F.lit("2024-05-"), F.left(digits, F.lit(2)), F.lit("/section-"), F.left(digits, F.lit(2))),
    )
    plain = pick(
        6, "commit ", "sha256: ", "checksum = ", "see ", "the order ", "id: ", "and ", "of ", "https://example.com/", "https://example.com:", "file ", "words then ", 'md5="'
    )
    words = keys.withColumn("word", F.translate(F.left(F.regexp_replace(key, "[0-9]", ""), F.lit(7)), "abcdef", "aeinrt"))
    word = F.col("word")
    described = pick(
        14,
        *_DESCRIPTIONS.split("|"),
        *(F.concat(F.lit(x), F.lit(";")) for x in ("string", "text", "number", "boolean", "any", "null")),
        *("YOUR_API_KEY_HERE", "your-token", "<password>", "changeme", "REPLACE_ME", "xxxxxxxx", "********", "example-key-1234", "..."),
        *("${VAULT_SECRET}", "$PASSWORD", "%s", "{{token}}", "os.environ[TOKEN]", "process.env.SECRET", "getToken(user)", "readline()", "config.password", "input(1)", "req->auth", "{", "["),
        *(word for _ in range(40)),
        *(F.concat(word, F.lit(mark)) for mark in (".", ",", ".", ",")),
    )
    values = words.select("id", *(c.alias(name) for name, c in {"known": known, "password": password, "secret": secret, "named": named, "harmless": harmless, "described": described}.items()))
    known, password, secret, named, harmless, described = (F.col(name) for name in values.columns[1:])
    # A plain word right after the sign may be a password; one in a sentence is none.
    describing = F.when(described.rlike("^[a-z]+[.,]?$"), F.concat(pick(2, "the ", "use ", "\n", "", "// "), pick(3, "token", "secret", "password", "auth", "Password"), pick(15, ": ", " = ", ": "))).otherwise(named)
    naming = F.when(secret.rlike("^[a-z]+$"), F.concat(pick(2, "the ", "use ", "\n", "export ", ";", ""), pick(3, "password", "PASSWORD", "pwd", "secret"), pick(15, "=", '="', "='"))).otherwise(named)
    alone = pick(10, "", "", "the key ", "use ", "see ", "and ", "- ", "id: ", "words then ", "\n")
    address = F.concat(pick(11, "postgres", "mysql", "redis", "https", "amqp", "mongodb+srv"), F.lit("://"), pick(12, "user", "admin", "app", ""), F.lit(":"))
    is_secret, place = F.col("id") % 2 == 0, pick(13, "named", "named", "named", "alone", "address")
    by_place = lambda named, alone, address: F.when(place == "alone", alone).when(place == "address", address).otherwise(named)
    return values.select(
        F.when(is_secret, by_place(secret, known, password)).when(place == "named", described).otherwise(harmless).alias("finding"),
        F.when(is_secret, by_place(naming, alone, address)).when(place == "named", describing).otherwise(plain).alias("before"),
        F.when(is_secret & (place == "address"), "@db.example.com/main").otherwise("").alias("after"),
        pick(7, "src/app", "docs", "src0", "notes", "tests/data").alias("path"),
        is_secret.cast("double").alias("is_secret"),
    )


def train_forest(labelled: DataFrame, known_words: DataFrame, trees: int = TREES) -> PipelineModel:
    """Fit the forest on labelled findings (columns as ``example_findings`` gives them)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_secret", numTrees=trees, maxDepth=8, seed=7)
    rows = saved(with_features(labelled, known_words), "findings")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def scan_secrets(
    documents: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """Per finding: ``doc_id``, ``finding``, ``at`` (its first character), ``score``, ``is_secret`` and all ``places``."""
    known_words = saved(dictionary(documents, text), "dictionary")
    model = train_forest(example_findings(documents.sparkSession) if labelled is None else labelled, known_words)
    found = with_features(saved(candidates(documents, doc_id, text, path), "candidates"), known_words)
    scored = model.transform(found).select("row", "doc_id", "finding", "at", F.struct(vector_to_array("probability")[1].alias("score"), (-F.col("at")).alias("first")).alias("each"))
    best = scored.groupBy("row", "finding").agg(F.first("doc_id").alias("doc_id"), F.max("each").alias("best"), F.sort_array(F.collect_set("at")).alias("places"))
    return best.select("doc_id", "finding", (-F.col("best.first")).alias("at"), "best.score", (F.col("best.score") >= MIN_SCORE).alias("is_secret"), "places")


def redact_secrets(documents: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret of ``found`` replaced by ``mark`` at its places."""
    span = F.struct(F.col("place").alias("at"), (F.col("place") + F.length("finding")).alias("end"))
    spans = found.where("is_secret").select(F.col("doc_id").alias("_of"), "finding", F.explode("places").alias("place")).groupBy("_of").agg(F.sort_array(F.collect_set(span)).alias("_spans"))
    joined = documents.join(spans, F.col(doc_id) == F.col("_of"), "left").withColumn("_pieces", F.when(F.col("_spans").isNotNull(), _with_ends(_pieces(F.col(text)))))

    def clean(piece: Column) -> Column:
        before = piece["end"] - F.length(piece["piece"])
        inside = F.filter("_spans", lambda s: (s["at"] > before) & (s["at"] <= piece["end"]))
        start = F.struct((before + 1).cast("long").alias("next"), F.lit("").alias("text"))

        def step(done: Column, s: Column) -> Column:
            # Of overlapping secrets, the later ones only lengthen what is left out.
            kept = F.substring(piece["piece"], (done["next"] - before).cast("int"), F.greatest(s["at"] - done["next"], F.lit(0)).cast("int"))
            new = F.when(s["at"] >= done["next"], F.concat(done["text"], kept, F.lit(mark))).otherwise(done["text"])
            return F.struct(F.greatest(done["next"], s["end"]).alias("next"), new.alias("text"))

        rest = lambda done: F.concat(done["text"], F.substring(piece["piece"], (done["next"] - before).cast("int"), F.length(piece["piece"])))
        return F.aggregate(inside, start, step, rest)

    redacted = F.array_join(F.transform("_pieces", clean), "")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(redacted)).select(documents.columns)
