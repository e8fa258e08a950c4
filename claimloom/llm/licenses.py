"""License detection using n-gram matching and diagonal voting.

Each document's word n-grams are joined to their positions in the templates. Hits from the same
occurrence of a template share a *diagonal*: the document position minus the template position.
Insertions and deletions shift later hits to a neighbouring diagonal. Bands of diagonals with enough
votes are then verified by word-level alignment. Repeated phrases in a long template cause spurious
votes that can widen a band or merge several, so verification searches a band for all occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
)

from claimloom.llm.alignment import Aligner
from claimloom.llm.core.arrays import rolling_hashes
from claimloom.llm.core.batches import Columns, map_texts, make_text_udf
from claimloom.llm.core.documents import (
    DOC_KEY,
    join_doc_results,
    select_with_key,
    text_bytes,
    unwrap_docs,
)
from claimloom.llm.core.texts import WordSpans, ascii_lower, find_words, utf8_bytes
from claimloom.llm.license_texts import DEFAULT_TEMPLATES, LicenseTemplate
from claimloom.sources.frames import create_constant_table

# Limit on the total number of template words, which are broadcast to every executor.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_MATCH_SCHEMA = "struct<first_word: long, n_words: long, name: string, label: string, score: double>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_score: float = 0.8,
    ngram_size: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the array of template matches in each text.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each match
    has a zero-based ``first_word``, its ``n_words``, the template's ``name`` and ``label``, and a
    ``score``: the number of words the match and template share in order, divided by the length of
    the longer. At the default ``min_score``, templates of up to four words must match exactly.

    Returns one row per input row, including duplicates. Null or empty text has no words or matches.
    """
    words = [
        _WORD_PATTERN.findall(template.text.encode().lower()) for template in templates
    ]
    if not words or not all(words) or sum(map(len, words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need at least one word each and {MAX_TEMPLATE_WORDS} at most"
        )
    sizes = sorted({min(ngram_size, len(template_words)) for template_words in words})
    ngrams = map_texts(
        select_with_key(docs, text_bytes().alias("text")),
        partial(_hash_document_ngrams, sizes),
        "key_id long, key_hash long, grams array<long>",
    )
    hits = ngrams.select(*DOC_KEY, posexplode("grams").alias("index", "gram")).join(
        broadcast(
            _build_template_ngrams(docs.sparkSession, words, ngram_size, min_score)
        ),
        "gram",
    )
    bands = _find_candidate_bands(
        hits.withColumn("diagonal", expr(f"index div {len(sizes)} - position"))
    )

    aligners_bc = docs.sparkSession.sparkContext.broadcast(
        list(zip(templates, map(Aligner, words)))
    )
    verify_udf = make_text_udf(
        lambda texts, candidates: _verify_candidates(
            aligners_bc.value, min_score, texts, candidates
        ),
        f"n_words long, licenses array<{_MATCH_SCHEMA}>",
    )
    scanned = join_doc_results(docs, bands).withColumn(
        "scan", verify_udf(text_bytes("doc.text"), "bands")
    )
    return unwrap_docs(
        scanned, n_words=col("scan.n_words"), licenses=col("scan.licenses")
    )


def _tokenize_words(texts: pa.Array) -> WordSpans:
    data, offsets = utf8_bytes(texts)
    data = ascii_lower(data)
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    return find_words(data, is_word_byte.view(np.uint8), offsets)


def _hash_document_ngrams(sizes: Sequence[int], chunk: pa.RecordBatch) -> Columns:
    """Hash the n-gram of each size starting at each word, using 0 if it overruns the text."""
    words = _tokenize_words(chunk["text"])
    remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.hashes)
    )
    ngrams = np.column_stack(
        [rolling_hashes(words.hashes, size) * (remaining >= size) for size in sizes]
    )
    ngram_lists = pa.ListArray.from_arrays(
        words.offsets * len(sizes), ngrams.ravel().view(np.int64)
    )
    return *chunk.select(DOC_KEY).columns, ngram_lists


def _build_template_ngrams(
    spark: SparkSession, templates: list[list[bytes]], ngram_size: int, min_score: float
) -> DataFrame:
    """Build a lookup table of each n-gram's ``template``, ``position`` and voting thresholds.

    The thresholds derive from ``min_score``: a match can shift by at most ``gap`` diagonals, and
    each of those edits costs up to ``ngram_size`` votes.
    """
    rows = []
    for template_id, words in enumerate(templates):
        size = min(ngram_size, len(words))
        max_gap = int(len(words) * (1 - min_score) + 1e-9)
        hashes = rolling_hashes(
            _tokenize_words(pa.array([b" ".join(words)])).hashes, size
        )
        ngrams = hashes[: len(words) - size + 1].view(np.int64).tolist()
        limits = (len(words), max_gap, len(ngrams) - size * max_gap)
        rows += [
            (ngram, template_id, position, *limits)
            for position, ngram in enumerate(ngrams)
        ]
    schema = "gram long, template int, position int, length int, gap int, needed int"
    return create_constant_table(spark, rows, schema)


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Return each document's ``bands``: word ranges where a template meets its vote threshold."""
    group_cols = [*DOC_KEY, "template", "length", "gap", "needed"]
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("gap")
    return (
        hits.groupBy(*group_cols, "diagonal")
        .agg(F.size(collect_set("position")).alias("votes"))
        .repartition(*DOC_KEY)
        .withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("start"),
            (F.max("diagonal") + col("length")).alias("end"),
        )
        .filter("votes >= needed")
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("template", "start", "end")).alias("bands"))
    )


def _verify_candidates(
    templates: list[tuple[LicenseTemplate, Aligner]],
    min_score: float,
    texts: pa.Array,
    candidates: pa.Array,
) -> Columns:
    licenses = []
    for text, bands in zip(texts, candidates.to_pylist()):
        words = _WORD_PATTERN.findall(text.as_py().lower()) if bands else []
        matches = set()
        for band in bands or ():
            (template, aligner), band_start = templates[band["template"]], max(
                band["start"], 0
            )
            for start, length, score in aligner.copies(
                words[band_start : band["end"]], min_score
            ):
                matches.add(
                    (band_start + start, length, template.name, template.label, score)
                )
        licenses.append(sorted(matches))
    return np.diff(_tokenize_words(texts).offsets), licenses
