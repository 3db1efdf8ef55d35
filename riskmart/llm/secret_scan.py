"""Secrets in texts, with a random forest that removes false findings.

Patterns find candidates: private key blocks, strings with the prefix of a known
kind of key, long strings with digits, and whatever is assigned to a name like
``password``.  The forest then judges each occurrence by its length, how its
characters alternate, how much of it dictionary words cover, whether it is part
of a path, and the words beside it.  One occurrence judged a secret makes the
value one everywhere in its text.  Everything runs as column expressions within a row, so a scan
neither shuffles nor leaves the JVM.
"""

from __future__ import annotations

import json
import random
import re
import string
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.sources.store import work_root

_KEY_LINE = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
#: Line breaks may be escaped, and header lines may stand before the key.
KEY_BLOCK = (
    r"-----BEGIN " + _KEY_LINE + r"(?:[\s\\rn\"']{0,20}[A-Z][A-Za-z-]{2,30}: [^\n\\]{1,200}){0,9}"
    r"[A-Za-z0-9+/=\s\\\"',>]*+-----END " + _KEY_LINE
)
KNOWN_KEY = (
    r"(?<![A-Za-z0-9])(?:A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[a-z]-|[prs]k_(?:live|test)_|sk-|SG\.|hf_|npm_|pypi-|eyJ)"
    r"[A-Za-z0-9_+/=-]{12,}+(?:\.[A-Za-z0-9_+/=-]++){0,9}"
)
#: Starts only where a run of such characters does, so a long run is read once.
LONG_STRING = r"(?<![A-Za-z0-9_+/-])([_+/-]*+)((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_+/-]{11,}+={0,2})"
ASSIGNMENT = (
    r"(?i:pass(?![aei])|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth(?!or)|credential|bearer)"
    r"[\w.-]{0,30}\\?[\"']?\]?\s{0,3}(?:=>|:=|==?|:)\s{0,3}(?:(?i:bearer|basic|token)\s{1,3})?\\?[\"']?"
)
ASSIGNED = (
    r"(?<=\\\")[^\"\\\n]++(?=\\\")"
    r"|(?<=\")[^\"\\\n]*+(?:\\.[^\"\\\n]*+){0,500}+(?=\")|(?<=')[^'\\\n]*+(?:\\.[^'\\\n]*+){0,500}+(?=')"
    r"|[^\s\"'<>]*[^\s\"'<>,;.)\]}]"
)
#: Stands around findings while a text is taken apart.
EDGE = "\x01"
#: Each pattern with its replacement, which puts edges around the finding.
PATTERNS = [
    (f"({KEY_BLOCK}|{KNOWN_KEY})|{LONG_STRING}", f"$2{EDGE}$1$3{EDGE}"),
    (f"({ASSIGNMENT})({ASSIGNED})", f"$1{EDGE}$2{EDGE}"),
]
#: Words that stand before secrets, and before strings that only look like one.
TELLING = r"(?i)pass|pwd|secret|token|api.?key|access.?key|auth|credential|bearer|private"
HARMLESS = r"(?i)commit|hash|sha|md5|checksum|digest|uuid|guid|etag|build|version|revision|example|sample|order|invoice"
DICTIONARY = (
    "about access account admin after again android apple article backup before change client config count "
    "data date default demo device document dummy email example field file first format from here home image "
    "index item label large letter line list main message model name number order other page password path "
    "photo place placeholder please point product public query report sample screen secret server service "
    "small some start state street string system table test text that their there this time title token "
    "update user value version video water which window with word work world would year your key api the and for"
).split()
BESIDE = 28
#: Characters of a finding that it is judged by.
JUDGED = 1000
#: Shorter secrets are masked only where they stand alone, not inside words.
SHORT = 12
MASK = "[SECRET]"


def _share(value: Column, pattern: str) -> Column:
    """Share of a string's characters that a pattern covers."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def _features(found: Column) -> Column:
    value, before, after = found["head"], found["before"], found["after"]
    runs = F.size(F.regexp_extract_all(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0)))
    numbers = {
        "length": F.length(value),
        "alternation": runs / F.length(value),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(64)),
        "dictionary": _share(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "hex": _share(value, "[0-9a-f]"),
        "separators": _share(value, "[^A-Za-z0-9]"),
        "path": (F.length(value) - F.length(F.replace(value, F.lit("/"), F.lit("")))) + before.rlike(r"[/\\.@]$").cast("int") + after.isin("/", "\\", "@").cast("int"),
        "telling": before.rlike(TELLING).cast("int"),
        "harmless": before.rlike(HARMLESS).cast("int"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("int"),
        "unspoken": _share(F.lower(value), "[b-df-hj-np-tv-xz0-9]{4,}"),
        "code": value.rlike(r"^[$%{<*]+[A-Za-z{(*]|[A-Za-z_]\(|^[A-Za-z_]+([.:]+[A-Za-z_]+)+$|[a-z],? [a-z]").cast("int"),
    }
    return F.struct(found["value"].alias("value"), *(c.cast("double").alias(n) for n, c in numbers.items()))


FEATURES = ["length", "alternation", "variety", "dictionary", "digits", "capitals", "hex", "separators", "path", "telling", "harmless", "assigned", "unspoken", "code"]


def labelled_findings(count: int = 6000, seed: int = 7) -> list[tuple[str, int]]:
    """Made-up findings in context, each labelled 1 (secret) or 0 (looks like one)."""
    rng = random.Random(seed)
    letters = string.ascii_letters + string.digits
    pick: Callable[[str, int], str] = lambda kinds, n: "".join(rng.choices(kinds, k=n))
    word = lambda: pick(string.ascii_lowercase, rng.randint(2, 9))
    spoken = lambda: "".join(pick("bcdfghklmnprstvw", 1) + pick("aeiou", 1) + pick("nrstl", rng.randint(0, 1)) for _ in range(rng.randint(1, 4)))
    hexes, names = "0123456789abcdef", ["password", "secret", "token", "api_key", "auth_token", "access_key", "client_secret", "passwd"]
    assign = lambda value: f"{rng.choice(names)}{rng.choice(['=', ': ', ' = '])}{(q := rng.choice(['', chr(34), chr(39)]))}{value}{q}"

    def key_block() -> str:
        kind, end, body = rng.choice(["", "RSA ", "EC ", "ENCRYPTED "]), rng.choice(["\n", "\\n"]), rng.choice([hexes, letters + "+/"])
        headers = rng.choice([[], ["Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{pick('0123456789ABCDEF', 32)}", ""]])
        lines = [pick(body, 64) for _ in range(rng.randint(3, 26))]
        return end.join([f"-----BEGIN {kind}PRIVATE KEY-----", *headers, *lines, f"-----END {kind}PRIVATE KEY-----"])

    secrets = [
        lambda: assign(pick(hexes, rng.choice([16, 18, 24, 32, 40, 64]))),
        lambda: assign(pick(letters, rng.randint(14, 48))),
        lambda: assign(pick(letters + "+/", rng.randint(20, 60)) + "=="),
        lambda: "AKIA" + pick(string.ascii_uppercase + "234567", 16),
        lambda: rng.choice(["ghp_", "xoxb-", "sk_live_", "AIza"]) + pick(letters, rng.randint(28, 40)),
        lambda: assign(pick(letters + "!@#$%^&*?", rng.randint(7, 16))),
        lambda: assign(spoken().capitalize() + rng.choice(["", "@", "_", "#"]) + pick(string.digits, rng.randint(2, 4)) + rng.choice(["", "!", "?", "$"])),
        key_block,
    ]
    others = [
        lambda: assign(rng.choice([spoken(), spoken(), rng.choice(DICTIONARY), spoken().capitalize()])),
        lambda: assign(rng.choice(["None", "null", "true", "false", "string", "str", "required", "********", "xxxxxx", "...", "1", "0", str(rng.randint(2, 9999))])),
        lambda: assign(rng.choice(["{0}.{1}", "get_{0}()", "{0}.{1}({0}", "${0}", "${{{0}}}", "<{0}>", "{{{{{0}}}}}", "your_{0}_{1}", "{0}_{1}", "{0}-{1}"]).format(spoken(), rng.choice(DICTIONARY))),
        lambda: f'{rng.choice(names)}: "{" ".join(spoken() for _ in range(rng.randint(2, 12)))}"',
        lambda: pick(string.digits, rng.randint(12, 19)),
        lambda: f"{rng.choice(['id', 'uuid', 'order', 'request'])} {uuid.UUID(int=rng.getrandbits(128))}",
        lambda: f"{rng.choice(['commit', 'sha1', 'md5', 'checksum', 'etag', 'revision', 'build'])}{rng.choice([' ', ': ', '='])}{pick(hexes, rng.choice([32, 40, 64]))}",
        lambda: assign("_".join(rng.choices(DICTIONARY, k=3)) + pick(string.digits, 2)),
        lambda: assign(rng.choice(["x", "0", "1", "a"]) * rng.randint(12, 30) + "1"),
        lambda: "/".join(rng.choices(DICTIONARY, k=3)) + f"/{rng.choice(DICTIONARY)}-{rng.randint(1, 9999)}",
        lambda: f"{rng.choice(DICTIONARY)}-{rng.choice(DICTIONARY)}-{rng.randint(2000, 2030)}-{rng.randint(10, 12)}",
        lambda: f"20{rng.randint(10, 30)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
        lambda: word() + word() + word() + str(rng.randint(0, 99)),
        lambda: f"https://{word()}.example.com/{pick(hexes, 12)}{rng.randint(0, 9)}/{word()}",
    ]
    rows = []
    for i in range(count):
        made = rng.choice(others if i % 2 else secrets)()
        rows.append((" ".join(word() for _ in range(5)) + " " + made + " " + word(), 1 - i % 2))
    return rows


@dataclass(frozen=True)
class Branch:
    """A decision: go left if the feature is at most the limit."""

    feature: str
    limit: float
    left: Branch | float
    right: Branch | float

    def vote(self, row: Column) -> Column:
        left, right = (side.vote(row) if isinstance(side, Branch) else F.lit(side) for side in (self.left, self.right))
        return F.when(row[self.feature] <= self.limit, left).otherwise(right)


def _read_tree(lines: list[str]) -> Branch | float:
    """A tree from Spark's printed form, which it prints depth first."""
    line = lines.pop(0)
    if found := re.search(r"Predict: (\S+)", line):
        return float(found[1])
    feature, limit = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _read_tree(lines)
    lines.pop(0)
    return Branch(FEATURES[int(feature)], float(limit), left, _read_tree(lines))


def train_forest(spark: SparkSession, trees: int = 24, depth: int = 6) -> list[Branch | float]:
    """A random forest trained on labelled findings, as plain decision trees.

    Their features are checkpointed first.  Else each of the training's plans
    would hold the text of all findings, and the driver keeps those plans.
    """
    made = json.dumps([{"text": text, "label": label} for text, label in labelled_findings()])
    rows = spark.range(1).select(F.inline(F.from_json(F.lit(made), "array<struct<text:string,label:int>>")))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    found = rows.select("label", F.inline(_candidates(F.col("text")))).select("label", *FEATURES).checkpoint()
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt").fit(vectors)
    return [_read_tree(tree.toDebugString.strip().splitlines()[1:]) for tree in forest.trees]


def _occurrences(text: Column, pattern: str, edged: str) -> Column:
    """Array of all findings of a pattern with what stands before and after each."""
    plain = F.when(F.contains(text, F.lit(EDGE)), F.translate(text, EDGE, "\n")).otherwise(text)

    def between(parts: Column) -> Column:
        places = F.slice(F.sequence(F.lit(1), F.size(parts), F.lit(2)), F.lit(1), F.floor(F.size(parts) / 2).cast("int"))
        return F.transform(places, lambda i: F.struct(
            F.get(parts, i).alias("value"), F.left(F.get(parts, i), F.lit(JUDGED)).alias("head"),
            F.right(F.get(parts, i - 1), F.lit(BESIDE)).alias("before"), F.left(F.get(parts, i + 1), F.lit(1)).alias("after"),
        ))

    return _once(F.split(F.regexp_replace(plain, pattern, edged), EDGE, -1), between)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _candidates(text: Column) -> Column:
    found = F.concat(*(_occurrences(text, pattern, edged) for pattern, edged in PATTERNS))
    return F.transform(F.filter(found, lambda one: one["value"] != ""), _features)


def _alone(value: Column) -> Column:
    """Pattern for a value that is not part of a longer word."""
    quoted = F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))


def secrets_in(text: str | Column, forest: list[Branch | float], least: float = 0.5) -> Column:
    """Array of the secrets in a text: ``value``, ``at`` (place of its first
    occurrence, from 1) and ``score``, the share of trees that call it one where
    most do."""
    text = F.col(text) if isinstance(text, str) else text

    def judged(row: Column) -> Column:
        votes = [tree.vote(row) if isinstance(tree, Branch) else F.lit(tree) for tree in forest]
        return F.struct(row["value"].alias("value"), (sum(votes[1:], votes[0]) / len(votes)).alias("score"))

    def distinct(found: Column) -> Column:
        def one(value: Column) -> Column:
            scores = F.transform(F.filter(found, lambda other: other["value"] == value), lambda other: other["score"])
            short_at = F.length(F.get(F.split(text, _alone(value), F.lit(2)), F.lit(0))) + 1
            at = F.when(F.length(value) < SHORT, short_at).otherwise(F.instr(text, value))
            return F.struct(value.alias("value"), at.alias("at"), F.array_max(scores).alias("score"))

        return F.transform(F.array_distinct(F.transform(found, lambda other: other["value"])), one)

    return _once(F.filter(F.transform(_candidates(text), judged), lambda found: found["score"] >= least), distinct)


def find_secrets(documents: DataFrame, forest: list[Branch | float]) -> DataFrame:
    """One row per document and secret: ``doc_id``, ``at``, ``n_chars``, ``score``
    and ``value_sha256``, which lets findings be compared without showing them.

    A secret that repeats in a document is one finding.  Null and empty texts
    have none; other columns are ignored; repeated rows each get their findings.
    """
    found = documents.select("doc_id", F.inline(secrets_in("text", forest)))
    return found.select("doc_id", "at", F.length("value").alias("n_chars"), "score", F.sha2("value", 256).alias("value_sha256"))


def mask_secrets(documents: DataFrame, forest: list[Branch | float]) -> DataFrame:
    """``documents`` with every occurrence of a secret in ``text`` masked.  All
    rows and columns stay; a null text stays null."""
    def mask(text: Column, value: Column) -> Column:
        return F.when(F.length(value) < SHORT, F.regexp_replace(text, _alone(value), F.lit(MASK))).otherwise(F.replace(text, value, F.lit(MASK)))

    # Longer ones first, as a secret may hold another.
    ordered = F.array_sort(F.transform(secrets_in("text", forest), lambda found: F.struct((-F.length(found["value"])).alias("order"), found["value"].alias("value"))))
    return documents.withColumn("text", F.aggregate(ordered, F.col("text"), lambda text, found: mask(text, found["value"])))
