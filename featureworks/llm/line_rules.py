"""Line-first cleaning of texts, in built-in expressions only.

Every line is judged by rules on punctuation, navigation and boilerplate; failing lines are removed, and a
document that loses too much of its text that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"[.!?…。！？｡．।॥؟۔։።፧။។៕།᠃]"
# Scripts whose prose often has no mark at the end of a sentence.
UNMARKED = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\p{IsArabic}]"
MARK = r"[#*$%&|<>»•·]"  # symbols, and what separates the entries of a menu
LEAST_SENTENCE = 50  # characters; shorter lines may be headings
SHORT_LINE = 200  # characters; longer lines are prose that may mention such phrases
# Phrases of page furniture: consent notices, calls to act, and site footers.
BOILERPLATE = (r"(?iu)(?<!\p{L})(cookie policy|privacy policy|terms of (use|service)|all rights reserved|accept cookies|"
               r"sign up for|subscribe to our|click here|read more|skip to content|back to top|"
               r"javascript is disabled|share on (facebook|twitter)|powered by|"
               r"alle rechte vorbehalten|datenschutzerklärung|cookies akzeptieren|hier klicken|weiterlesen|nach oben|"
               r"tous droits réservés|politique de confidentialité|accepter les cookies|cliquez ici|lire la suite|"
               r"todos los derechos reservados|política de (privacidad|cookies)|aceptar cookies|haga clic aquí|leer más|"
               r"все права защищены|политика конфиденциальности|читать далее)(?!\p{L})")


def failing_line(line: Column) -> Column:
    """Whether a line is no prose: symbols or menu bars, page furniture, or text without any sentence end."""
    return (
        (20 * F.regexp_count(line, F.lit(MARK)) > F.length(line))
        | ((F.length(line) < SHORT_LINE) & line.rlike(BOILERPLATE))
        | ((F.length(line) >= LEAST_SENTENCE) & ~line.rlike(f"{SENTENCE_END}|{UNMARKED}")))


def _measured(docs: DataFrame) -> DataFrame:
    """Adds the base measures of text.  Each step is a projection of its own, so that no array is built twice."""
    text = F.coalesce("text", F.lit(""))
    out = (docs.withColumn("words", F.filter(F.split(text, SPACE), lambda w: w != ""))
           .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
           .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    out = out.withColumn("grams", F.expr(
        "transform(slice(hashes, 5, size(hashes)), "
        "(h, i) -> xxhash64(hashes[i], hashes[i + 1], hashes[i + 2], hashes[i + 3], h))"))
    # Sorted by hash, equal windows lie side by side.
    out = out.withColumn("sorted", F.expr(
        "if(size(array_distinct(grams)) < size(grams), "
        "sort_array(transform(grams, (g, i) -> struct(g AS gram, i AS at))), array())"))
    repeated = F.expr("""
        aggregate(
            array_sort(filter(
                transform(sorted, (x, k) -> if(x.gram <=> get(sorted, k - 1).gram OR x.gram <=> get(sorted, k + 1).gram,
                                               x.at, -1)),
                at -> at >= 0)),
            struct(-5 AS last, 0L AS total),
            (s, at) -> struct(at AS last, s.total + least(5, at - s.last) AS total),
            s -> s.total)""")
    return (out.withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOL)).cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", repeated.cast("long")))


def clean_lines(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Clean every text line by line and judge what is left.

    Returns doc_id, the base measures (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), base_failed,
    kept, lines_removed and clean_text.  docs needs doc_id and text; other columns are ignored.  A document
    is kept unless it has under ten words, over a fifth of its words lie in repeated five-word windows, or its
    failing lines hold more than `most_lost` of its characters.  A null or empty text has no words, and is not
    kept.  Blank lines are dropped from clean_text.  Windows are compared as 64-bit hashes.
    """
    docs = _measured(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    docs = docs.withColumn("good", F.filter("lines", lambda line: ~failing_line(line)))
    clean = F.array_join("good", "\n")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.length(clean) >= (1 - most_lost) * F.length(F.array_join("lines", "\n")))).alias("kept"),
        (F.size("lines") - F.size("good")).cast("long").alias("lines_removed"), clean.alias("clean_text"))
