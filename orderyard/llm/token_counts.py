"""Token counts of a sentencepiece model by a deterministic transducer.

A text's tokens are those of its beginning, but for the last few: each new character
either adds a token or joins the tokens before it. Two tokens stand side by side in a
result exactly if the model leaves them apart when it reads the two alone, so
the last tokens decide what the next character does. They are the transducer's
state, and each transition carries the change in the number of tokens. States and
transitions are compiled from the model's pieces when a text first needs them.

A long text is cut into chunks that are read on their own, in any task. A chunk
gives a map from what is unfinished before it to what is unfinished after it and
the tokens between; such maps compose associatively, pair by pair.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderyard.sources.inputs import read_table

#: Texts of more characters are read in chunks of this many.
CHUNK_CHARS = 1 << 20
TOKEN_LIMIT = 4096
#: Transitions that a Python worker keeps before it compiles afresh (about 250 MB).
KEPT_TRANSITIONS = 600_000
SPACE = "▁"  # the model's own sign for a space


@dataclass(frozen=True)
class StateMap:
    """What a chunk does to any state: `first` goes on from the state before it, `last` is unfinished after it.

    `tokens` lie between. last is None if nothing in the chunk is sure to part two tokens.
    """

    first: str
    tokens: int = 0
    last: str | None = None


class State(dict):
    """Transitions by character, each to the next state and the change in tokens.

    `open` is the end of the text that a longer piece may still take in. `ends` holds, for each
    place from its start to its end, the token that ends there and the tokens up to there,
    counted from the end of the text.
    """

    __slots__ = ("compiler", "open", "ends")

    def __init__(self, compiler: CountingTransducer, open_: str, ends: tuple[tuple[str, int], ...]):
        self.compiler, self.open, self.ends = compiler, open_, ends

    def __missing__(self, character: str) -> tuple[State, int]:
        self[character] = move = self.compiler.compile(self, character)
        return move


class CountingTransducer:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.beginnings = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        #: Characters that some piece holds side by side; between any others two tokens part.
        self.neighbours = {piece[n:n + 2] for piece in self.scores for n in range(len(piece) - 1)}
        self.followed = {pair[0] for pair in self.neighbours}
        self.states: dict[tuple, State] = {}
        self._restart()

    def _restart(self) -> None:
        """Forget all transitions. A state in use stays right and compiles its own again."""
        for state in self.states.values():
            state.clear()
        self.compiled = 0
        self.apart: dict[tuple[str, str], bool] = {}
        self.states = {}
        self.start = self._state("", (("", 0),))

    def _state(self, open_: str, ends: tuple[tuple[str, int], ...]) -> State:
        if (open_, ends) not in self.states:
            self.states[open_, ends] = State(self, open_, ends)
        return self.states[open_, ends]

    def _merged(self, text: str) -> list[str]:
        """The model's pieces of a short text: the best-scored neighbours join first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            n = min(joined)[1]
            parts[n:n + 2] = [parts[n] + parts[n + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        if (left, right) not in self.apart:
            self.apart[left, right] = self._merged(left + right) == [part for part in (left, right) if part]
        return self.apart[left, right]

    def compile(self, state: State, character: str) -> tuple[State, int]:
        """The one token that can end with this character, after the tokens that the state holds."""
        if self.compiled >= KEPT_TRANSITIONS:
            self._restart()
        self.compiled += 1
        text = state.open + character
        for n, (before, tokens) in enumerate(state.ends):
            token = text[n:]
            if (token in self.scores or len(token) == 1) and self._stay_apart(before, token):
                break
        # A character without a piece is written as its bytes.
        change = tokens + (1 if token in self.scores else len(token.encode()))
        ends = [(end, count - change) for end, count in state.ends] + [(token, 0)]
        skipped = next(n for n in range(len(text) + 1) if n == len(text) or text[n:] in self.beginnings)
        text, ends = text[skipped:], ends[skipped:]
        before = ends[0][0][-1:]
        if before + text[0] not in self.neighbours if text else before not in self.followed:
            ends[0] = ("", ends[0][1])  # whatever token ends there, it stays apart from the next
        return self._state(text, tuple(ends)), change

    def tokens(self, text: str) -> int:
        """Tokens of a text that begins where two tokens part."""
        state, total = self.start, 0
        for character in text:
            state, change = state[character]
            total += change
        return total

    def read(self, chunk: str) -> StateMap:
        def parts(n: int) -> bool:
            return chunk[n - 1:n + 1] not in self.neighbours

        first = next(filter(parts, range(1, len(chunk))), None)
        if first is None:
            return StateMap(chunk)
        last = next(filter(parts, range(len(chunk) - 1, 0, -1)))
        return StateMap(chunk[:first], self.tokens(chunk[first:last]), chunk[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.last is None:
            return StateMap(a.first + b.first, b.tokens, b.last)
        if b.last is None:
            return StateMap(a.first, a.tokens, a.last + b.first)
        return StateMap(a.first, a.tokens + self.tokens(a.last + b.first) + b.tokens, b.last)

    def total(self, maps: list[StateMap]) -> int:
        """Tokens of a text from the maps of its chunks, composed pair by pair."""
        while len(maps) > 1:
            maps = [self.compose(*maps[n:n + 2]) if n + 1 < len(maps) else maps[n] for n in range(0, len(maps), 2)]
        return self.tokens(maps[0].first) + maps[0].tokens + self.tokens(maps[0].last or "")


@lru_cache(maxsize=1)
def _transducer(path: str) -> CountingTransducer:
    """One for all tasks of a Python worker, so that transitions are compiled once."""
    return CountingTransducer(path)


def _signed(text: Column) -> Column:
    """The text as the model reads it: with its sign for spaces, and one before the first word."""
    return F.when(text == "", "").otherwise(F.concat(F.lit(SPACE), F.translate(text, " ", SPACE)))


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of each text as the model gives them, without begin and end signs; null counts as empty."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(model_path)
        for texts in batches:
            yield texts.map(transducer.tokens).astype("int64")

    return counted(_signed(F.coalesce(text, F.lit(""))))


def _long_text_tokens(texts: DataFrame, model_path: str) -> DataFrame:
    """Tokens per `digest` of long texts, whose chunks are read in tasks of their own; equal texts are read once."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(model_path)
        for rows in batches:
            maps = pd.DataFrame([astuple(transducer.read(chunk)) for chunk in rows["chunk"]], columns=["first", "tokens", "last"])
            yield pd.concat([rows[["digest", "at"]], maps], axis=1)

    def compose(key: tuple, maps: pd.DataFrame) -> pd.DataFrame:
        in_order = maps.sort_values("at")[["first", "tokens", "last"]].itertuples(index=False)
        total = _transducer(model_path).total([StateMap(*row) for row in in_order])
        return pd.DataFrame({"digest": [key[0]], "n_tokens": [total]})

    chunks = texts.select("digest", F.posexplode(F.regexp_extract_all(
        _signed(F.col("text")), F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))).alias("at", "chunk"))
    maps = chunks.dropDuplicates(["digest", "at"]).mapInPandas(read, "digest string, at int, first string, tokens long, last string")
    return maps.groupBy("digest").applyInPandas(compose, "digest string, n_tokens long")


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each document with its UTF-8 bytes (`n_bytes`) and tokens (`n_tokens`), as the model gives them.

    One row comes back per row, with repeated and null keys too. Null texts count as
    empty, an empty table gives an empty one, and other columns are not read.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.char_length("text") > CHUNK_CHARS
    short = docs.where(~is_long).select("key", "n_bytes", token_count(F.col("text"), model_path).alias("n_tokens"))
    long = docs.where(is_long).withColumn("digest", F.sha2("text", 256))
    counted = long.drop("text").join(_long_text_tokens(long, model_path), "digest").select("key", "n_bytes", "n_tokens")
    return short.union(counted).withColumnRenamed("key", key)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
