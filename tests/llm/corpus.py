"""Helpers for building small test corpora and vector tables. All words, including the toxic ones, are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.operators.rows import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ["sk", "vä", "rd", "tö", "ng", "hj", "el"],
    "south": ["ca", "mi", "ño", "lu", "pe", "za", "el"],
    "east": ["жи", "ло", "ва", "ще", "ну"],
}
TOXIC_WORDS = ["grobnik", "grobnast", "zlurp", "fnarg"]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "node",
        "id",
        "bucket",
        "queue",
        "position",
        "copy",
        "copies",
        "count",
        "SCORE",
        "ids",
    ),
    *(
        "label",
        "prediction",
        "digest",
        "rank",
        "block",
        "component_id",
        "_slice",
        "_salt",
        "with.dot",
        "first",
    ),
)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


class CorpusGenerator(random.Random):
    def words(self, count, lang="north"):
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def prose(self, num_words, lang="north"):
        return " ".join(self.words(num_words, lang))

    def rude_prose(self, num_clean_words, lang="north"):
        words = self.words(num_clean_words, lang) + self.choices(TOXIC_WORDS, k=2)
        self.shuffle(words)
        return " ".join(words)

    def documents(self, count, first_id=0):
        """Generate document rows, skewed so that about a third come from one source."""
        langs = self.choices(list(SYLLABLES), k=count)
        sources = self.choices("aabcde", k=count)
        texts = (self.prose(self.randint(1, 120), lang) for lang in langs)
        return list(
            zip(range(first_id, first_id + count), texts, langs, sources, strict=True)
        )


def generate_edge_case_documents(long_doc_word_count=30_000):
    """Generate regular documents, then edge cases: nulls, no words, very long text, duplicates, unusual characters."""
    generator = CorpusGenerator(1)
    regular_docs = generator.documents(40)
    return [
        *regular_docs,
        *[regular_docs[0]] * 5,
        (1, "the same id with another text", "north", "a"),
        (None, "no id at all", "north", "a"),
        (None, None, None, None),
        (None, None, None, None),
        (100, None, "north", "b"),
        (101, "", "south", "b"),
        (102, " \t\r\n\x0b\x0c", None, "only blanks"),
        (103, "12 + 34 = ?", "north", None),
        (
            104,
            "ÉCOLE École\u00a0x 𠮷田 e\u0301 \x00 <|endoftext|> it's  \n\n end ",
            None,
            "",
        ),
        (105, regular_docs[2][1], "east", "Z"),
        (-7, "x" * 70_000, "north", "𠮷"),
        (2**62, generator.prose(long_doc_word_count), "north", "￮"),
    ]
