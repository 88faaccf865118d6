"""Groups of spelling variants: words one letter apart, led to their common form.

An index of variable-length grams finds the pairs. Its dictionary holds all grams of two
letters, and longer ones only where the shorter gram is frequent. A word is cut into the
longest grams of the dictionary, less those inside another. For each word it is known how
many of its grams one edit can affect at most; so two near words share a gram among each
one's rarest grams, that number plus one. Only the lists of those grams are merged, by length
and position, and each meeting is verified. Words that one edit can affect wholly meet
each other by their halves, one of which an edit leaves alone.

Defined cases: null words don't count. Texts without letters have no words. Words have no
order, so repeated rows count as often as they occur. Empty tables give no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.tables import save

LETTERS = r"([A-Za-zÀ-ÿ]+)"
SHORTEST, LONGEST = 2, 4
# A gram is extended if more than one in so many words has it. So the dictionary is bounded
# by the alphabet and this number, not by the corpus.
EXTENDED_SHARE = 1_000
# A form occurs at least so many times as often as its variant.
LEAD = 5


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case; accented letters stay."""
    plain = F.octet_length(text) == F.length(text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def words_of(docs: DataFrame, text_col: str = "text", *others: str) -> DataFrame:
    """word, for each run of letters in each whole text, and the ``others`` of its row."""
    runs = docs.select(*others, F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(1))).alias("run"))
    return runs.select(*others, lower_ascii(F.col("run")).alias("word"))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams and in how many places of the distinct ``words`` they stand."""
    places = F.flatten(
        F.transform(
            F.sequence(F.lit(SHORTEST), F.lit(LONGEST)),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length("word") - size + 1, F.lit(1))), lambda at: F.substring("word", at, size)
            ),
        )
    )
    counts = words.select(F.explode(places).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    counts = save(counts.where(F.length("gram") >= SHORTEST), "grams")
    frequent = counts.where(F.col("n") > words.count() / EXTENDED_SHARE).select(F.col("gram").alias("start"))
    extended = F.col("gram").substr(F.lit(1), F.length("gram") - 1) == F.col("start")
    longer = counts.where(F.length("gram") > SHORTEST).join(frequent, extended, "left_semi")
    kept = counts.where(F.length("gram") == SHORTEST).unionByName(longer)
    return {row.gram: row.n for row in kept.toLocalIterator()}


class GramIndex:
    """The grams of a word, and how many of them one edit can affect."""

    def __init__(self, dictionary: dict[str, int]):
        self.dictionary = dictionary
        self.starts = {gram[:cut] for gram in dictionary for cut in range(1, len(gram))}
        self.ends = {gram[cut:] for gram in dictionary for cut in range(1, len(gram))}

    def grams(self, word: str) -> list[tuple[int, int]]:
        """Start and end of each gram: the longest at each place, if not inside an earlier one."""
        found, covered = [], 0
        for start in range(len(word) - SHORTEST + 1):
            end = min(start + LONGEST, len(word))
            while end - start > SHORTEST and word[start:end] not in self.dictionary:
                end -= 1
            if end > covered:
                found.append((start, end))
                covered = end
        return found

    def affected(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The most grams of ``word`` that one inserted, deleted or replaced letter can change.

        An edit changes a gram if it lies inside. It can also make a longer gram that covers
        this one: one that starts with the letters before the edit, or ends with those after."""
        size = len(word)
        # From where a gram could reach over place i, and how far one that began before it.
        first = [min((p for p in range(max(0, i - LONGEST + 1), i) if word[p:i] in self.starts), default=size) for i in range(size + 1)]
        last = [max((e for e in range(i + 1, min(size, i + LONGEST - 1) + 1) if word[i:e] in self.ends), default=0) for i in range(size + 1)]
        most = 0
        for i in range(size + 1):
            replaced = inserted = 0
            for start, end in grams:
                if end <= i:
                    covered = start >= first[i]
                    replaced += covered
                    inserted += covered
                else:
                    replaced += start <= i or end <= last[i + 1]
                    inserted += start < i or end <= last[i]
            most = max(most, inserted, replaced if i < size else 0)
        return most

    def keys(self, word: str) -> tuple[list[str], list[str]]:
        """Keys under which a word meets near ones: of its own length, and one letter shorter."""
        grams, size = self.grams(word), len(word)
        affected = self.affected(word, grams)
        rarest = sorted(grams, key=lambda x: (self.dictionary.get(word[x[0] : x[1]], 0), word[x[0] : x[1]], x[0]))
        own, longer = [], []
        for start, end in rarest[: affected + 1]:
            gram = word[start:end]
            own.append(f"{size} {start} {gram}")
            longer += [f"{size - 1} {start} {gram}", f"{size - 1} {start - 1} {gram}"]
        if affected >= len(grams):
            for keys, shorter in ((own, size), (longer, size - 1)):
                half = shorter // 2
                keys += [f"{shorter} <{word[:half]}", f"{shorter} >{word[size - shorter + half :]}"]
        return own, longer


def _key_rows(dictionary: dict[str, int]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GramIndex(dictionary)
        for batch in batches:
            keys, longer, place = [], [], []
            for at, word in enumerate(batch["word"].to_pylist()):
                own, more = index.keys(word)
                keys += own + more
                longer += [False] * len(own) + [True] * len(more)
                place += [at] * (len(own) + len(more))
            some = batch.take(pa.array(place, pa.int32()))
            yield pa.RecordBatch.from_arrays([some["word"], some["n"], pa.array(keys, pa.string()), pa.array(longer, pa.bool_())], ["word", "n", "key", "longer"])

    return rows


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of distinct words (word, n) that are one edit apart, in both directions."""
    rows = counts.mapInArrow(_key_rows(gram_dictionary(counts)), "word string, n long, key string, longer boolean")
    keyed = save(rows.withColumn("key", F.xxhash64("key")), "word-keys")
    one = keyed.where("not longer").select("key", "word", "n")
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), "longer")
    apart = (F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    pairs = one.join(other, (one["key"] == other["key"]) & apart).select("word", "n", "near", "near_n").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_forms(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Each frequent word with its form: the commonest word one edit away, if that is at least
    five times as common. ``root`` is where forms lead to in the end."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = save(counts.where(F.col("n") >= min_count), "words")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best["near"].alias("near"), F.max("near_n").alias("near_n"))
    leads = F.col("near_n") >= LEAD * F.col("n")
    forms = save(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("near")).alias("form"), F.when(leads, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step at least LEAD times as common, so chains are short; each turn doubles the reach.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = save(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
