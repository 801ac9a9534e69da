"""Search for credentials in every version of every file, each text scanned once.

Texts are addressed by their SHA-256.  A ledger table remembers which texts
were scanned with which version of the rules and what was found, so a later
run scans only texts, or rule versions, that it has not seen.  Findings are
joined back to every path that holds the text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.stored import stored

#: Kind, pattern, group whose length counts, and its least length; in the order in which kinds are listed.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
RULE_VERSION = 1
LEDGER = "blob binary, rule_version int, n_assign long, n_access long, n_hex long, spans string"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by the order of the kinds."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rule_version: int = RULE_VERSION) -> DataFrame:
    """Scan the texts of ``versions`` (path, text) that ``ledger`` lacks; returns the ledger rows to add.

    A ledger row is (blob, rule_version, n_assign, n_access, n_hex, spans).
    One path is chosen per text; copies, however many, are not scanned again.
    """
    blobs = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    chosen = blobs.groupBy("blob").agg(F.min("path").alias("path"), F.lit(rule_version).alias("rule_version"))
    if ledger is not None:
        chosen = chosen.join(ledger.select("blob", "rule_version"), ["blob", "rule_version"], "left_anti")
    named = blobs.join(chosen.where("path is not null"), ["path", "blob"]).select("blob", "text")
    unnamed = blobs.where("path is null").join(chosen.where("path is null").select("blob"), "blob", "left_semi").select("blob", "text")

    def scanned(batches):
        for batch in batches:
            found = [find_secrets(text) for text in batch["text"].to_pylist()]
            counts = {f"n_{kind}": pa.array([sum(x[0] == kind for x in own) for own in found], pa.int64()) for kind, *_ in RULES}
            spans = pa.array([",".join(f"{kind}:{start}:{end}" for kind, start, end in own) for own in found], pa.string())
            yield pa.RecordBatch.from_pydict({"blob": batch["blob"], "rule_version": pa.array([rule_version] * len(found), pa.int32()), **counts, "spans": spans})

    rows = named.unionByName(unnamed).mapInArrow(scanned, LEDGER)
    return rows.dropDuplicates(["blob"])


def secrets_by_path(versions: DataFrame, ledger: DataFrame, rule_version: int = RULE_VERSION) -> DataFrame:
    """Findings of every row of ``versions``: path, n_assign, n_access, n_hex and ``spans`` as kind:start:end.

    A null text reads as empty.  Rows with equal paths each get their own
    text's findings.
    """
    known = ledger.where(F.col("rule_version") == rule_version).drop("rule_version")
    blobs = versions.select("path", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("blob"))
    return blobs.join(known, "blob").drop("blob")


def kept_ledger(versions: DataFrame, path: str) -> DataFrame:
    """The ledger in folder ``path``, begun if missing, after adding the texts of ``versions`` that it lacks."""
    reader = versions.sparkSession.read.schema(LEDGER)
    try:
        known = reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    scan_unseen(versions, known).write.mode("append").parquet(path)
    return reader.parquet(path).dropDuplicates(["blob", "rule_version"])  # two runs at once may add the same text


def document_secrets(spark, folder: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every row of the ``documents`` table, with the SHA-256 of the list of spans.

    With ``ledger_path``, texts that earlier runs added to that ledger are not
    scanned again; without it, every distinct text is scanned.
    """
    versions = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("path"), "text")
    ledger = kept_ledger(versions, ledger_path) if ledger_path else stored(scan_unseen(versions), "secret-ledger")
    found = secrets_by_path(versions, ledger)
    return found.select(F.col("path").alias("doc_id"), "n_assign", "n_access", "n_hex", F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")
