"""Personal data replaced by keyed surrogates of the same kind, in built-in expressions only.

A detected entity gets a made-up value of the same type and format, derived from a key and the entity.  The
same entity gets the same surrogate in every document, and different entities get different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.llm.tables import staged

# One or more titles, after which a name follows.
TITLES = (r"(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)"
          r"(?![\p{L}\p{N}])\.? )+")
# What is looked for, in order of precedence.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"""(?i:password|passwd|secret|token|api[_-]?key)\s{0,2}[=:]\s{0,2}["']?[^\s"']{6,}""",
    "access_key": r"AKIA[A-Z0-9]{16}\b",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}\b",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}\b|\(\d{3}\) ?\d{3}-\d{4}\b|\d{3}[.-]\d{3}[.-]\d{4}\b",
    "card": r"\d(?:[ -]?\d){12,18}\b",
    "social": r"\d{3}-\d{2}-\d{4}\b",
    "person": TITLES + r"\p{Lu}[\p{L}'’-]+(?: \p{Lu}[\p{L}'’-]+){0,2}",
}
# Entities never start inside a word, which spares most places of a text the search.
ENTITY = "(?<![A-Za-z0-9])(?:" + "|".join(PATTERNS.values()) + ")"
# The part of an entity that stays: country codes, the issuer's digit, the name of a secret, a title.
KEPT = {"phone": r"^\+\d{1,3}", "card": r"^\d", "iban": "^[A-Z]{2}", "access_key": "^AKIA",
        "secret": r"""^[^=:]*[=:]\s*["']?""", "person": "^" + TITLES}
FEMALE = r"^(Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа)\b"
# Syllables of made-up names, by script.
LATIN = ["ba", "den", "fo", "gar", "hel", "jo", "kar", "len", "mi", "nor", "pe", "ro", "sal", "tem", "vi", "wen"]
CYRILLIC = ["ба", "ден", "фо", "гар", "хел", "жо", "кар", "лен", "ми", "нор", "пе", "ро", "сал", "тем", "ви", "зен"]
ATTEMPTS = 200


def _pick(seed: str, place: str, n: int) -> str:
    return f"pmod(xxhash64({seed}, {place}), {n})"


def _letters(low: str, high: str, seed: str = "seed", place: str = "i") -> str:
    n = ord(high) - ord(low) + 1
    return f"char(CAST({ord(low)} + {_pick(seed, place, n)} AS INT))"


def _luhn(value: str) -> str:
    """Sum of a card number's digits, every second one from the right doubled, modulo ten."""
    return f"""pmod(aggregate(transform(reverse(filter(split({value}, ''), c -> c RLIKE '[0-9]')),
        (c, i) -> CAST(c AS INT) * (1 + i % 2) - IF(i % 2 = 1 AND CAST(c AS INT) > 4, 9, 0)), 0, (s, x) -> s + x), 10)"""


def _kind(value: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _surrogate(entities: DataFrame, key: str) -> DataFrame:
    """Adds surrogate to (value, kind, attempt)."""
    kept = F.lit("")
    for kind, pattern in KEPT.items():
        kept = F.when(F.col("kind") == kind, F.regexp_extract("value", pattern, 0)).otherwise(kept)
    names = lambda parts: "array(" + ", ".join(f"'{p}'" for p in parts) + ")"
    out = (entities.withColumn("kept", kept)
           .withColumn("rest", F.expr("substring(value, length(kept) + 1)"))
           .withColumn("seed", F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "value", "attempt"), 256))
           .withColumn("hex", F.expr("rest RLIKE '^([0-9a-f]+|[0-9A-F]+)$'"))
           # Formats with little room grow by a character after every eight collisions.
           .withColumn("shape", F.expr("concat(IF(kind = 'email', regexp_extract(rest, '^[^@]+@[^.]+', 0), rest), "
                                       "repeat('0', CAST(attempt DIV 8 AS INT)))")))
    out = out.withColumn("same_shape", F.expr(f"""array_join(transform(split(shape, ''), (c, i) -> CASE
        WHEN kind = 'secret' AND hex THEN substring(IF(rest RLIKE '[A-F]', '0123456789ABCDEF', '0123456789abcdef'),
            CAST(1 + {_pick('seed', 'i', 16)} AS INT), 1)
        WHEN c RLIKE '[0-9]' AND kind = 'phone' AND NOT coalesce(get(split(shape, ''), i - 1) RLIKE '[0-9]', false)
            THEN {_letters('2', '9')}
        WHEN c RLIKE '[0-9]' THEN {_letters('0', '9')}
        WHEN c RLIKE '\\\\p{{Lu}}' THEN {_letters('A', 'Z')}
        WHEN c RLIKE '\\\\p{{L}}' THEN {_letters('a', 'z')}
        ELSE c END), '')"""))
    # Each word of a name has its own surrogate, so that a family name stays the same with any first name.
    word_seed = "sha2(concat_ws('\\u001f', secret, w, attempt), 256)"
    out = out.withColumn("secret", F.lit(key)).withColumn("name", F.expr(f"""array_join(transform(split(rest, ' '),
        w -> concat(initcap(array_join(transform(sequence(1, 3 + CAST(attempt DIV 8 AS INT)), k -> element_at(
            IF(w RLIKE '\\\\p{{IsCyrillic}}', {names(CYRILLIC)}, {names(LATIN)}),
            CAST(1 + {_pick(word_seed, 'k', 16)} AS INT))), '')),
            CASE WHEN NOT value RLIKE '{FEMALE.replace(chr(92), chr(92) * 2)}' THEN ''
                 WHEN w RLIKE '\\\\p{{IsCyrillic}}' THEN 'на' ELSE 'na' END)), ' ')"""))
    number = "concat(kept, substring(same_shape, 1, length(same_shape) - 1), '0')"
    return out.withColumn("surrogate", F.expr(f"""CASE kind
        WHEN 'ip' THEN array_join(transform(sequence(1, 4), i -> 1 + {_pick('seed', 'i', 254)}), '.')
        WHEN 'email' THEN concat(same_shape, '.example.com')
        WHEN 'person' THEN concat(kept, name)
        WHEN 'card' THEN concat(substring({number}, 1, length({number}) - 1),
                                pmod({_luhn('value')} - {_luhn(number)}, 10))
        ELSE concat(kept, same_shape) END""")).select("value", "kind", "attempt", "surrogate")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for a table of distinct values.

    A surrogate that equals another one, or any real value, is drawn again until all are distinct.
    """
    pending = values.select("value", _kind(F.col("value")).alias("kind"), F.lit(0).alias("attempt"))
    # Real values and surrogates in use come first among equals, so that no drawn one can win against them.
    taken = values.select(F.col("value").alias("surrogate"))
    equals = Window.partitionBy("surrogate").orderBy(F.col("value").asc_nulls_first())
    done = None
    for _ in range(ATTEMPTS):
        drawn = _surrogate(pending, key).unionByName(taken, allowMissingColumns=True)
        drawn = staged(drawn.withColumn("place", F.row_number().over(equals)).where("value IS NOT NULL")
                       .withColumn("won", F.col("place") == 1).drop("place"), "surrogates")
        won = drawn.where("won").select("value", "surrogate")
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("surrogate"))
        pending = drawn.where("NOT won").select("value", "kind", (F.col("attempt") + 1).alias("attempt"))
        if pending.isEmpty():
            return done
    raise RuntimeError("some formats have fewer possible values than the data has entities")


def _with_names(found: DataFrame) -> DataFrame:
    """Adds names, the words of all names in a text with their surrogates, and pattern, which finds entities and names.

    A person named once with a title is often named without it later.
    """
    bare = lambda c: F.split(F.regexp_replace(c, KEPT["person"], ""), " ")
    people = F.filter(F.map_entries("surrogates"), lambda e: e["key"].rlike(f"^(?:{PATTERNS['person']})$"))
    found = found.withColumn("names", F.array_sort(F.flatten(F.transform(people, lambda e: F.arrays_zip(
        bare(e["key"]).alias("name"), bare(e["value"]).alias("surrogate"))))))
    names = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join("names.name", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return found.withColumn("pattern", F.when(F.size("names") > 0, names).otherwise(ENTITY))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with every detected entity in `text` replaced; all other columns and rows stay as they are.

    The words of a name that follows a title are replaced wherever they stand in that text.  Null, empty and clean
    texts do not change.  The key decides the surrogates: with the same key and the same
    documents they come out the same.  It is part of the query plan, so keep plans and event logs as safe as the key.
    """
    names = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    text = F.col("row.text").cast("string")
    pattern = F.lit(ENTITY)
    # Few texts hold personal data; only those go through joins.
    found = staged(whole.where(text.rlike(ENTITY)).select(
        "row", F.md5(text).alias("text_key"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("entities")),
        "personal-data")
    pairs = found.select("text_key", F.explode(F.array_distinct("entities")).alias("value")).distinct()
    surrogates = assign_surrogates(pairs.select("value").distinct(), key)
    maps = (pairs.join(surrogates, "value").groupBy("text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates")))
    text = F.col("row.text").cast("string")
    changed = _with_names(found.join(maps, "text_key")).select(
        "row", "surrogates", "names", F.split(text, F.col("pattern"), -1).alias("between"),
        F.regexp_extract_all(text, F.col("pattern"), F.lit(0)).alias("entities"))
    surrogate = lambda e: F.coalesce(
        F.col("surrogates")[e], F.get("names.surrogate", F.array_position("names.name", e).cast("int") - 1))
    changed = changed.select(F.col("row").withField("text", F.array_join(F.zip_with(
        "between", F.transform("entities", surrogate), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).alias("row"))
    clean = whole.where(~F.coalesce(text.rlike(ENTITY), F.lit(False)))
    return clean.unionByName(changed).select("row.*")
