"""Finding benchmark items in documents, also with other numbers, names and units. Only built-in functions run.

Texts become tokens, and tokens a template in which numbers, names and units are typed placeholders. Windows
of the template are hash-joined with the benchmark's. Windows at the same shift form a passage, which counts
only if its slots are filled consistently: what is the same in the item is the same in the document, and
different names stay different. Windows of the plain lower-cased tokens are joined too, so that a literal
copy is found however it is capitalised and however few fixed words it has.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ledgerlens.llm.corpus import (
    row_key,
    flatten_doc_struct,
    text_or_empty,
    join_doc_results,
)
from ledgerlens.llm.sieve import sparse_join

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)

# Words, single letters of those scripts, numbers with their separators, and signs of arithmetic and money. Other
# punctuation is ignored.
TOKEN_PATTERN = (
    r"[a-z[\p{L}\p{M}&&[^"
    + _UNSPACED_SCRIPT_RANGES
    + r"]]]+|\p{L}\p{M}*|[0-9]+(?:[.,][0-9]+)*+|[\p{Sc}%°+=×÷^]"
)

# English numerals, units of measure, and words that often open a sentence without being names.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
UNIT_WORDS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
    ft yard yards mile miles mph mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week
    weeks month months year years cent cents dollar dollars euro euros peso pesos $ € £ ¥ percent % degree degrees
    °""".split()
SENTENCE_START_WORDS = """a after all an and as at before but by calculate compute does each every find for from given he
    her his how if in is it its let of on she so solve suppose that the their then there these they this to we what
    when where which while who why with you""".split()

_LITERAL, _TEMPLATE = 0, 1


@dataclass(frozen=True)
class Decontaminator:
    """A document holds an item if consistent passages cover `min_tokens` of it, or all of a shorter item.

    Passages are at least `window` tokens long, and a template window needs `min_fixed` tokens that are not
    placeholders. An item shorter than a window must occur whole and literally. Texts without tokens match nothing.
    Items that share an id count as one, and so do items without an id.
    """

    window: int = 8
    min_tokens: int = 13
    min_fixed: int = 3

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Every row, with what it holds of the `benchmark` (`item_id`, `text`). Repeated rows fare alike.

        The added columns are `contaminated`, `n_items`, `matched_tokens` of the best covered item, and
        `reparameterised`: whether a slot is filled differently than in the benchmark.
        """
        summary = self.matches(docs, benchmark).groupBy("key")
        findings = summary.agg(
            F.count("*").alias("items"),
            F.max("matched_tokens").alias("most"),
            F.max("changed_slots").alias("changed"),
        )
        return flatten_doc_struct(
            join_doc_results(docs, findings),
            contaminated=col("items").isNotNull(),
            n_items=coalesce("items", lit(0)),
            matched_tokens=coalesce("most", lit(0)),
            reparameterised=coalesce("changed", lit(0)) > 0,
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """The rows, unchanged, that hold no item."""
        findings = self.matches(docs, benchmark).groupBy("key").count()
        return flatten_doc_struct(
            join_doc_results(docs, findings).filter(col("count").isNull())
        )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Per document's `key` and `item_id`: `matched_tokens`, and `changed_slots` of the longest passage."""
        texts = docs.select(row_key().alias("key"), "text")
        passages = (
            self._passages(texts, benchmark)
            .groupBy("key")
            .agg(collect_list("passage").alias("passages"))
        )
        suspects = _tokenize_texts(sparse_join(texts, passages, "key"))
        checked = suspects.select(
            "key", inline(transform("passages", _compare_slot_values))
        )
        items = checked.filter("consistent").groupBy("key", "item_id")
        covered = items.agg(
            size(_array_union_agg("covered")).alias("matched_tokens"),
            expr("max_by(changed, struct(size(covered), -changed))").alias(
                "changed_slots"
            ),
            F.min("needed").alias("needed"),
        )
        return covered.filter("matched_tokens >= needed").drop("needed")

    def _windows(
        self, tokenised: DataFrame, literal_lengths: Column, *carried: str
    ) -> DataFrame:
        """The `hash` and `length` of the windows that start `at` each token: the template's, and the literal ones."""
        both = array(
            *(
                transform(tokens, lambda token: xxhash64(token))
                for tokens in ("words", "template")
            )
        )
        forms = tokenised.select(*carried, posexplode(both).alias("form", "hashes"))
        lengths = when(col("form") == _LITERAL, literal_lengths).otherwise(
            lit([self.window])
        )
        forms = forms.withColumn("length", explode(lengths))
        length = col("length")
        count = greatest(size("hashes") - length + 1, lit(0))
        # The places beyond a shorter window's end are filled with nulls, which do not enter the hash.
        places = (
            F.slice("hashes", at + 1, when(length > at, count).otherwise(0))
            for at in range(self.window)
        )
        windows = forms.select(
            *carried,
            "form",
            "length",
            posexplode(arrays_zip(*places)).alias("at", "tokens"),
        )
        return windows.select(
            *carried, "form", "length", "at", xxhash64("form", "tokens").alias("hash")
        )

    def _benchmark_windows(self, items: DataFrame) -> DataFrame:
        tokens = transform(
            sequence("at", col("at") + col("length") - 1),
            lambda at: struct(
                at.alias("at"),
                col("template")[at].alias("kind"),
                col("words")[at].alias("value"),
            ),
        )
        slots = F.filter(
            tokens,
            lambda token: (col("form") == _TEMPLATE) & (token.kind != token.value),
        )
        needed = least(size("words"), lit(self.min_tokens))
        windows = self._windows(
            items,
            array("literal_length"),
            "item_id",
            "words",
            "template",
            "literal_length",
        )
        described = windows.select(
            "hash",
            "item_id",
            col("at").alias("item_at"),
            slots.alias("slots"),
            needed.alias("needed"),
        )
        return described.filter(size("slots") <= self.window - self.min_fixed)

    def _passages(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = _tokenize_texts(benchmark.select("item_id", "text").distinct()).filter(
            size("words") > 0
        )
        items = items.withColumn(
            "literal_length", least(size("words"), lit(self.window))
        )
        lengths = {self.window, *items.agg(collect_set("literal_length")).first()[0]}
        windows = self._windows(_tokenize_texts(texts), lit(sorted(lengths)), "key")
        hits = sparse_join(
            windows, self._benchmark_windows(items), "hash", hot_keys=True
        )
        aligned = hits.groupBy(
            "key", "item_id", "form", (col("at") - col("item_at")).alias("shift")
        ).agg(
            _array_union_agg(
                sequence("item_at", col("item_at") + col("length") - 1)
            ).alias("covered"),
            _array_union_agg("slots").alias("slots"),
            F.min("needed").alias("needed"),
        )
        return aligned.select(
            "key",
            struct("item_id", "shift", "covered", "slots", "needed").alias("passage"),
        )


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    """Replace `text` by its lower-cased tokens, `words`, and by the `template` with one entry for each."""

    def placeholder(written: Column, word: Column) -> Column:
        is_name = (
            (written != word)
            & (written != upper(written))
            & ~word.isin(SENTENCE_START_WORDS)
        )
        is_number = ((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS)
        return (
            when(is_number, NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn(
            "written", regexp_extract_all(text_or_empty(), lit(TOKEN_PATTERN), 0)
        )
        .withColumn("words", transform("written", lambda token: lower(token)))
        .withColumn("template", zip_with("written", "words", placeholder))
        .drop("text", "written")
    )


def _compare_slot_values(passage: Column) -> Column:
    """Hold the item's slot values against what the document's `words` have in their places."""

    def filling(slot: Column) -> Column:
        found = get("words", slot.at + passage.shift)
        return struct(
            slot.kind.alias("kind"), slot.value.alias("original"), found.alias("found")
        )

    def all_differ(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    fillings = array_distinct(transform(passage.slots, filling))
    names = F.filter(fillings, lambda slot: slot.kind == NAME)
    return struct(
        *(passage[name].alias(name) for name in ("item_id", "covered", "needed")),
        (all_differ(fillings.original) & all_differ(names.found)).alias("consistent"),
        size(F.filter(fillings, lambda slot: slot.original != slot.found)).alias(
            "changed"
        ),
    )


def _array_union_agg(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
