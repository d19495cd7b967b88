"""Byte-level BPE token ids of texts, and texts from token ids, by recursive SQL in each partition.

Within a task, the new pieces of its texts become rows (word, position,
token). A recursive DuckDB query joins neighbouring rows with the merge table
and contracts each word's leftmost pair of minimal rank, until no word has a
pair left to merge. Decoding joins ids with the vocabulary and aggregates their
bytes in order. A repeated piece is encoded once.

Only the vocabulary (a file of fixed size) is sent to the tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.llm.common import packed, row_and, text_steps, unpacked
from cyclometrics.sources.tables import read_table

#: Texts are split into pieces by this pattern unless another is given.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text or ids that are translated together.
BYTES_AT_ONCE = 1_000_000
#: Pieces of a text that are held at once.
PIECES_AT_ONCE = 200_000
#: Pieces whose ids a Python worker remembers.
REMEMBERED = 300_000
#: Pieces in one recursive query.
WORDS_AT_ONCE = 25_000
#: Longer pieces have a query that merges all copies of a pair in one step, so that they don't take a step for each letter.
LONG_PIECE = 100

MERGE_SQL = """
WITH RECURSIVE steps(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM letters
    UNION ALL (
        WITH neighbours AS (
            SELECT word, pos, token, lag(pos) OVER w AS before, lead(token) OVER w AS next, lead(word) OVER w AS next_word
            FROM steps WHERE NOT done WINDOW w AS (ORDER BY pos)
        ), pairs AS (
            SELECT n.word, n.pos, n.token, n.before, m.merged, (m.merged::BIGINT << 32) | n.pos AS rank_and_pos
            FROM neighbours n LEFT JOIN merges m ON m.first = n.token AND m.second = n.next AND n.next_word = n.word
        ), best AS (
            SELECT word, min(rank_and_pos) AS rank_and_pos FROM pairs GROUP BY word
        )
        SELECT p.word, p.pos, CASE WHEN p.rank_and_pos = b.rank_and_pos THEN p.merged ELSE p.token END, b.rank_and_pos IS NULL
        FROM pairs p JOIN best b ON p.word = b.word
        WHERE b.rank_and_pos IS NULL OR p.before IS DISTINCT FROM (b.rank_and_pos & 4294967295)
    )
)
SELECT word, list(token ORDER BY pos) AS ids FROM steps WHERE done GROUP BY word ORDER BY word
"""

# Copies of a pair overlap only where a token is repeated; of each such run, every other pair is taken, leftmost first.
MERGE_LONG_SQL = """
WITH RECURSIVE steps(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM letters
    UNION ALL (
        WITH neighbours AS (
            SELECT word, pos, token, row_number() OVER w AS place, lead(token) OVER w AS next, lead(word) OVER w AS next_word
            FROM steps WHERE NOT done WINDOW w AS (ORDER BY pos)
        ), pairs AS (
            SELECT n.*, m.merged, m.together FROM neighbours n LEFT JOIN own_merges m ON m.first = n.token AND m.second = n.next AND n.next_word = n.word
        ), best AS (
            SELECT word, min(merged) AS least FROM pairs GROUP BY word
        ), copies AS (
            SELECT word, place, together, place - row_number() OVER (ORDER BY place) AS run FROM pairs JOIN best USING (word) WHERE merged = least
        ), taken AS (
            SELECT place FROM copies
            QUALIFY row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1 AND (together OR row_number() OVER (PARTITION BY word ORDER BY place) = 1)
        )
        SELECT p.word, p.pos, CASE WHEN t.place IS NULL THEN p.token ELSE p.merged END, b.least IS NULL
        FROM pairs p JOIN best b ON p.word = b.word LEFT JOIN taken t ON t.place = p.place LEFT JOIN taken gone ON gone.place = p.place - 1
        WHERE gone.place IS NULL
    )
)
SELECT word, list(token ORDER BY pos) AS ids FROM steps WHERE done GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT text, list(piece ORDER BY pos) AS pieces
FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def _numbered(lengths: Iterable[int]) -> np.ndarray:
    lengths = np.fromiter(lengths, np.int64)
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


class Codec:
    """Encodes and decodes with one vocabulary, given as lines of a base64 token and its rank."""

    def __init__(self, vocabulary: bytes, pattern: str):
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pattern = regex.compile(pattern)
        self.alphabet = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces: dict[str, bytes] = {}
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.merges = np.stack([first, second, merged])
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._load("merges", first=first, second=second, merged=merged)
        self._load("vocabulary", id=np.fromiter(self.ranks.values(), np.int32), piece=pa.array(list(self.ranks), pa.binary()))

    def _load(self, name: str, **columns) -> None:
        self.sql.register("given", pa.table(columns))
        self.sql.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.sql.unregister("given")

    def _merge(self, words: list[bytes], query: str) -> list[bytes]:
        data = np.frombuffer(b"".join(words), np.uint8)
        self._load("letters", word=_numbered(map(len, words)), pos=np.arange(len(data), dtype=np.int32), token=self.alphabet[data])
        ids = self.sql.sql(query).to_arrow_table()["ids"].combine_chunks()
        flat = ids.flatten().to_numpy().astype("<u4").tobytes()
        ends = (4 * ids.value_lengths().to_numpy().cumsum()).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """The ids of one long piece, with only the merges whose result occurs in it."""
        occurs = np.zeros(max(self.ranks.values()) + 1, bool)
        occurs[[rank for token, rank in self.ranks.items() if token in word]] = True
        first, second, merged = self.merges[:, occurs[self.merges[2]]]
        # Copies of a pair are merged together unless the result takes part in a merge that ranks before them.
        soonest = np.full(len(occurs), np.iinfo(np.int32).max)
        for part in (first, second):
            np.minimum.at(soonest, part, merged)
        self._load("own_merges", first=first, second=second, merged=merged, together=soonest[merged] > merged)
        return self._merge([word], MERGE_LONG_SQL)[0]

    def _learn(self, pieces: Iterable[str]) -> None:
        short, long = {}, {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.pieces[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                (short if len(data) <= LONG_PIECE else long)[piece] = data
        names, words = list(short), list(short.values())
        for i in range(0, len(names), WORDS_AT_ONCE):
            self.pieces.update(zip(names[i : i + WORDS_AT_ONCE], self._merge(words[i : i + WORDS_AT_ONCE], MERGE_SQL)))
        self.pieces.update({piece: self._merge_long(word) for piece, word in long.items()})

    def _joined(self, split: list[list[str]]) -> list[bytes]:
        """The ids of each list of pieces."""
        wanted = set().union(*split)
        if len(self.pieces) + len(wanted) > REMEMBERED:
            self.pieces.clear()
        self._learn(wanted - self.pieces.keys())
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        texts = [t.decode() for t in texts]
        if len(texts) > 1 or len(texts[0]) <= BYTES_AT_ONCE:
            return self._joined([self.pattern.findall(t) for t in texts])
        found, ids = self.pattern.finditer(texts[0]), []
        while pieces := [m[0] for m in islice(found, PIECES_AT_ONCE)]:
            ids += self._joined([pieces])
        return [b"".join(ids)]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes of each text's ids; a long text is decoded in parts."""
        if len(ids) == 1 and len(ids[0]) > BYTES_AT_ONCE:
            step = BYTES_AT_ONCE // 4 * 4
            return [b"".join(self.decode([ids[0][i : i + step]])[0] for i in range(0, len(ids[0]), step))]
        flat = np.frombuffer(b"".join(ids), "<u4")
        self._load("tokens", text=_numbered(len(i) // 4 for i in ids), pos=np.arange(len(flat), dtype=np.int32), id=flat.astype(np.int64))
        found = self.sql.sql(DECODE_SQL).to_arrow_table()
        pieces = found["pieces"].combine_chunks()
        if len(pieces.flatten()) != len(flat):
            raise ValueError("an id is not in the vocabulary")
        # In this order the bytes of all pieces lie one after the other; a text ends where its last piece does.
        joined = pieces.flatten().cast(pa.large_binary())
        ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][np.append(0, pieces.value_lengths().to_numpy().cumsum())].tolist()
        data = joined.buffers()[2].to_pybytes() if len(flat) else b""
        texts = [b""] * len(ids)
        for text, a, b in zip(found["text"].to_pylist(), ends, ends[1:]):
            texts[text] = data[a:b]
        return texts


@lru_cache(maxsize=1)
def codec(vocabulary: bytes, pattern: str) -> Codec:
    """One codec for each Python worker, whatever number of tasks it runs."""
    return Codec(vocabulary, pattern)


def translated(column: pa.Array, translate) -> pa.Array:
    """A binary column with ``translate`` applied to runs of its rows; nulls are empty."""
    done = []
    for _, _, data, offsets in text_steps(column, BYTES_AT_ONCE):
        values, ends = data.tobytes(), offsets.tolist()
        done += translate([values[a:b] for a, b in zip(ends, ends[1:])])
    return pa.array(done, pa.binary())


def _mapped(source: str, vocabulary: bytes, pattern: str, **steps: str):
    """Task: add a column for each step, made by that method of the codec from the column before."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(source)]
            for method in steps.values():
                columns.append(translated(columns[-1], getattr(codec(vocabulary, pattern), method)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns[1:]], names=["row", *steps])

    return run


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, text_col: str = "text", pattern: str = PATTERN, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and ``ids``, the token ids as a binary of little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. An input column named ``ids`` is
    replaced.
    """
    own = packed(docs, keep, text=text_col)
    run = _mapped("text", vocabulary, pattern, ids="encode")
    return unpacked(own.mapInArrow(run, row_and(own, "ids binary")), ["ids"])


def decode_ids(docs: DataFrame, vocabulary: bytes, ids_col: str = "ids", pattern: str = PATTERN, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and ``decoded``, the bytes that the ids stand for.

    Null ids give no bytes; an id outside the vocabulary fails. An input column
    named ``decoded`` is replaced.
    """
    own = packed(docs, keep, ids=ids_col)
    run = _mapped("ids", vocabulary, pattern, decoded="decode")
    return unpacked(own.mapInArrow(run, row_and(own, "decoded binary")), ["decoded"])


def document_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary at ``path``; by default the multilingual one in the folder ``$TOKENIZER_DIR``."""
    return read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(docs: DataFrame, vocabulary: bytes, keep_ids: bool = False) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document, and the ids themselves if wanted."""
    own = packed(docs, ["doc_id"], text="text")
    # Both directions in one pass, so that each task needs one codec.
    run = _mapped("text", vocabulary, PATTERN, ids="encode", decoded="decode")
    decoded = own.mapInArrow(run, row_and(own, "ids binary, decoded binary"))
    decoded = unpacked(decoded, ["ids", "decoded"])
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), *digests, *["ids"] * keep_ids)


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every stored document."""
    return token_digests(read_table(spark, folder, "documents"), document_vocabulary(vocabulary_path))
