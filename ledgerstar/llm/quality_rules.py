"""Document rules whose failures also count against the host that served the document.

Every text gets plain word statistics. Texts that fail a rule are counted per host. A host with few documents says
little, so its failure rate is shrunk towards a beta prior fitted to all hosts; documents of hosts that fail almost
everything go too. Rates are sums, so a host with a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.llm.beta_prior import fitted_prior, lowest_credible, shrunk
from ledgerstar.llm.scratch import stored
from ledgerstar.llm.word_blocks import LINE_BREAK, WHITE_SPACE, Texts, byte_set, split_words, texts_of, windows

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has it twice or more, and whether an equal one stands before it."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later, more = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    more[order[1:]] = same
    more[order[:-1]] |= same
    return more, later


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def word_statistics(texts: Texts) -> list[np.ndarray]:
    """The five columns of ``STATISTICS`` for each text."""
    words = split_words(texts, WHITE_SPACE)
    characters = ((texts.data & 0xC0) != 0x80) & ~WHITE_SPACE[texts.data]
    lines = split_words(texts, LINE_BREAK)
    line_owner = np.repeat(np.arange(len(lines.counts)), lines.counts)
    with_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    _, later = repeats(lines.hashes[with_word], line_owner[with_word])
    threes, first = windows(words.hashes, words.first, 3, short=False)
    owner = np.repeat(np.arange(len(words.counts)), np.diff(first))
    more, _ = repeats(threes, owner)
    at = (np.arange(len(threes)) - first[owner] + words.first[owner])[more]
    covered = np.zeros(len(words.hashes) + 2, bool)
    for place in range(3):
        covered[at + place] = True
    return [words.counts, sums_between(characters, texts.offsets), sums_between(SYMBOLS[texts.data], texts.offsets),
            np.bincount(line_owner[with_word][later], minlength=len(lines.counts)),
            sums_between(covered, words.first)]


def with_word_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the word statistics of the whole text; a null text has no words."""
    schema = T.StructType([*docs.select(*keep).schema, *(T.StructField(name, T.LongType()) for name in STATISTICS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in texts_of(batch.column(len(keep))).blocks():
                kept = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in word_statistics(texts))],
                                                 [*keep, *STATISTICS])

    return docs.select(*keep, text).mapInArrow(measure, schema)


def host_failure_rates(documents: DataFrame, host: str, failed: str, deviations: float = 2.0) -> DataFrame:
    """Per host: documents, failures, failure rate and the lowest failure rate that is credible.

    The bound lies ``deviations`` posterior standard deviations below the posterior mean.
    """
    hosts = documents.groupBy(host).agg(F.count("*").alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failed"))
    mean, strength = fitted_prior(hosts, "host_docs", "host_failed")
    rate = shrunk(F.col("host_docs"), F.col("host_failed"), F.lit(mean), strength)
    return hosts.withColumn("host_rate", rate).withColumn(
        "host_rate_low", lowest_credible(F.col("host_rate"), F.col("host_docs") + strength, deviations))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                    least_words: int = 50, most_repeated: float = 50.0, most_host_failures: float = 0.8) -> DataFrame:
    """Word statistics and verdict of every document.

    A document fails by itself with fewer than ``least_words`` words, or when more than ``most_repeated`` percent of
    them stand in repeated three-word windows. Otherwise it goes only if its host's failure rate is credibly above
    ``most_host_failures``. Documents without a host are judged by themselves. Null and empty texts have no words and
    fail. An empty table gives an empty result; further columns of the table are ignored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(with_word_statistics(docs.select(F.col(key), F.col(host).alias("_host"), F.col(text)), [key, "_host"], text)
                      .withColumn("base_failed", failed), "word_statistics")
    hosts = host_failure_rates(measured.where(F.col("_host").isNotNull()), "_host", "base_failed")
    host_kept = F.coalesce(F.col("host_rate_low") <= most_host_failures, F.lit(True))
    return (measured.join(hosts, "_host", "left")
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & host_kept).alias("kept"), "host_docs", "host_rate", "host_rate_low"))
