"""Token totals kept current by signed changes instead of recounts.

A change tells the tokens of a document before and after: an insert has no before, a
delete no after, and a revised count has both. Totals by source, language and tokenizer
are sums of the differences, so batches may come in any order.

Each batch is summed and written to a folder of its own, and then named in the log by creating one
small file, which succeeds once. A retried or repeated batch finds its name taken and
changes nothing; one that died before leaves only files that no total reads.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def _files(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commit_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals in ``store``; False if it already was there.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``tokens_before`` and ``tokens_after``. NULL keys
    have totals of their own. A change with neither count changes nothing. Every row counts,
    repeated ones too: a change is delivered once in a batch, and a batch any number of times.
    """
    path, files = _files(spark, store)
    entry = path(f"{store}/log/batch-{quote(batch, safe='')}")
    if files.exists(entry):
        return False
    attempt = uuid.uuid4().hex
    present = [F.col(c).isNotNull().cast("bigint") for c in ("tokens_after", "tokens_before")]
    (changes.groupBy(*KEY)
     .agg(F.sum(present[0] - present[1]).alias("n_docs"),
          F.sum(F.coalesce("tokens_after", F.lit(0)) - F.coalesce("tokens_before", F.lit(0)))
          .cast("bigint").alias("n_tokens"))
     .write.parquet(f"{store}/sums/{attempt}"))
    try:
        out = files.create(entry, False)
    except Exception:
        if files.exists(entry):
            return False  # another attempt at the batch was faster
        raise
    out.write(bytearray(attempt.encode()))
    out.close()
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; keys without documents are left out."""
    path, files = _files(spark, store)
    log = spark.read.text(f"{store}/log").collect() if files.exists(path(f"{store}/log")) else []
    folders = [f"{store}/sums/{entry['value']}" for entry in log]
    sums = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    return (sums.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs <> 0 OR n_tokens <> 0"))
