"""SentencePiece encoding and decoding by streaming Viterbi search.

A text is cut into the pieces of a given vocabulary so that the sum of the piece scores is largest. The
search moves through the text once. It keeps scores and backpointers only for a window as long as the
longest piece, plus what is not settled yet; as soon as the paths to all ends in the window run through
one boundary, the ids up to it are final and leave.

Most boundaries are known before the search: no piece reaches from a word into the blank behind it, so
all paths meet there. A batch of texts is therefore split at such places, each distinct stretch is
searched once, all stretches side by side, and only stretches without a boundary for long (encoded data,
scripts without blanks) go through the stream on their own.

Characters without a piece are written as the pieces of their UTF-8 bytes, so decoding gives back every
text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.shingles import mix, text_buffers

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# A character of the text that looks like SPACE is written by its bytes, to tell it from a blank.
_LITERAL_SPACE = 0x10FFFF + 1
_BLOCK_CHARS = 1 << 21
_LONGEST_STRETCH = 32
_FLAG_BITS = 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.array([1] + [_BASE] * 64, dtype=np.uint64))


@dataclass
class Vocabulary:
    """Pieces with scores, and one piece for each byte value."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    is_text: np.ndarray
    known: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        self.known = {p: i for i, p in enumerate(self.pieces) if self.is_text[i]}
        self.longest = max(map(len, self.known), default=1)
        self.unknown_score = float(self.scores[self.is_text].min(initial=0.0)) - 10
        # Whether all paths meet where a blank follows another character.
        self.meets_at_blanks = not any(SPACE in p.lstrip(SPACE) for p in self.known)
        ids = np.fromiter(self.known.values(), dtype=np.int64)
        hashes = np.array([_hash(p) for p in self.known], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.hashed_ids = hashes[order], ids[order]
        self.flags = np.zeros(1 << _FLAG_BITS, dtype=bool)
        self.flags[self.hashes >> np.uint64(64 - _FLAG_BITS)] = True
        texts = [bytes([b]) for b in range(256)]
        raw = [p.replace(SPACE, " ").encode() if self.is_text[i] else b"" for i, p in enumerate(self.pieces)]
        for value, piece in enumerate(self.byte_ids):
            raw[piece] = texts[value]
        self.byte_ends = np.cumsum([0] + [len(r) for r in raw])
        self.bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def spell(self, char: int) -> list[int]:
        """Byte pieces of a character without a piece of its own."""
        text = SPACE if char == _LITERAL_SPACE else chr(char)
        return [int(self.byte_ids[b]) for b in text.encode()]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces (on the driver; tasks receive the vocabulary)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                        for i in range(size)])
    return Vocabulary(
        [model.id_to_piece(i) for i in range(size)],
        np.array([model.get_score(i) for i in range(size)], dtype=np.float64),
        np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]),
        ~special,
    )


def _hash(piece: str) -> int:
    codes = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    return int(mix((codes * _POWERS[: len(codes)]).sum(dtype=np.uint64, keepdims=True))[0])


def stream_ids(chars: np.ndarray, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of one stretch of characters, each given out as soon as no later character can change it."""
    text = "".join("\0" if c == _LITERAL_SPACE else chr(c) for c in chars)
    best, back = {0: 0.0}, {}
    settled, reach = 0, vocabulary.longest
    for end in range(1, len(text) + 1):
        top, origin = -np.inf, (end - 1, -1)
        for start in range(max(0, end - reach), end):
            piece = vocabulary.known.get(text[start:end]) if chars[start] != _LITERAL_SPACE else None
            score = best[start] + (vocabulary.unknown_score if piece is None else vocabulary.scores[piece])
            if (piece is not None or start == end - 1) and score > top:
                top, origin = score, (start, -1 if piece is None else piece)
        best[end], back[end] = top, origin
        best.pop(end - reach, None)
        if end - settled >= 4 * reach or end == len(text):
            # Follow the paths of all ends that later pieces can start from, until they meet.
            open_ends = {end} if end == len(text) else set(range(end - reach + 1, end + 1))
            while len(open_ends) > 1:
                latest = max(open_ends)
                if latest <= settled:
                    break
                open_ends.remove(latest)
                open_ends.add(back[latest][0])
            meeting, path = max(open_ends), []
            at = meeting
            while at > settled:
                path.append((at - 1, back[at][1]))
                at = back[at][0]
            for place, piece in reversed(path):
                yield from [piece] if piece >= 0 else vocabulary.spell(int(chars[place]))
            for place in range(settled + 1, meeting + 1):
                back.pop(place, None)
            settled = meeting


def _search_stretches(chars: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best ids of the rows of `chars`, all of one length, and their number for each row.

    -1 - c stands for a character c without a piece.
    """
    count, length = chars.shape
    sums = np.zeros((length + 1, count), dtype=np.uint64)
    np.cumsum((chars.T.astype(np.uint64) + np.uint64(1)) * _POWERS[:length, None], axis=0, out=sums[1:])
    unpower = np.multiply.accumulate(np.array([1] + [pow(_BASE, -1, 1 << 64)] * length, dtype=np.uint64))
    best = np.zeros((length + 1, count))
    start_of = np.zeros((length + 1, count), dtype=np.int8)
    piece_of = np.zeros((length + 1, count), dtype=np.int32)
    for end in range(1, length + 1):
        top, start, piece = best[end], start_of[end], piece_of[end]
        top[:] = best[end - 1] + vocabulary.unknown_score
        start[:] = end - 1
        piece[:] = -1 - chars[:, end - 1].astype(np.int64)
        found_any = np.zeros(count, dtype=bool)
        for begin in range(max(0, end - vocabulary.longest), end):
            hashes = mix((sums[end] - sums[begin]) * unpower[begin])
            rows = np.flatnonzero(vocabulary.flags[hashes >> np.uint64(64 - _FLAG_BITS)])
            if not len(rows):
                continue
            place = np.searchsorted(vocabulary.hashes, hashes[rows])
            place[place == len(vocabulary.hashes)] = 0
            known = vocabulary.hashes[place] == hashes[rows]
            rows, ids = rows[known], vocabulary.hashed_ids[place[known]]
            score = best[begin, rows] + vocabulary.scores[ids]
            # The longer piece wins a tie; any piece wins over spelling out one character.
            better = (score > top[rows]) | (~found_any[rows] & (begin == end - 1) & (start[rows] == begin))
            rows, ids = rows[better], ids[better]
            top[rows], start[rows], piece[rows] = score[better], begin, ids
            found_any[rows] = True
    path = np.zeros((length, count), dtype=np.int32)
    taken = np.zeros((length, count), dtype=bool)
    at, rows = np.full(count, length), np.arange(count)
    while len(rows):
        path[at[rows] - 1, rows] = piece_of[at[rows], rows]
        taken[at[rows] - 1, rows] = True
        at[rows] = start_of[at[rows], rows]
        rows = rows[at[rows] > 0]
    return path.T[taken.T], taken.sum(axis=0)


def _spell_unknown(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace the marks of characters without a piece by their byte pieces."""
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids, counts
    chars, which = np.unique(-1 - ids[unknown].astype(np.int64), return_inverse=True)
    spelled = [vocabulary.spell(int(c)) for c in chars]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[unknown] = np.array([len(s) for s in spelled])[which]
    out = np.repeat(ids, sizes)
    starts = np.cumsum(sizes) - sizes
    for char, pieces in enumerate(spelled):
        places = starts[unknown[which == char]]
        for k, piece in enumerate(pieces):
            out[places + k] = piece
    rows = np.repeat(np.arange(len(counts)), counts)
    return out, np.bincount(rows, sizes, minlength=len(counts)).astype(np.int64)


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of ids of each text; none for null and empty texts."""
    codes = np.frombuffer("".join(f" {t}" for t in texts if t).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], dtype=np.int64)
    if not len(codes):
        return np.empty(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
    chars = np.where(codes == ord(SPACE), _LITERAL_SPACE, codes)
    blank = codes == ord(" ")
    chars[blank] = ord(SPACE)
    first = np.zeros(len(chars), dtype=bool)
    text_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    first[text_starts] = True
    if vocabulary.meets_at_blanks:
        first[1:] |= blank[1:] & ~blank[:-1]
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(chars))

    ids_of: list[np.ndarray] = []
    counts = np.zeros(len(starts), dtype=np.int64)
    offsets = np.zeros(len(starts), dtype=np.int64)
    filled = 0
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length <= _LONGEST_STRETCH:
            stretches = chars[starts[rows][:, None] + np.arange(length)]
            hashes = mix(((stretches.astype(np.uint64) + np.uint64(1)) * _POWERS[:length]).sum(axis=1, dtype=np.uint64))
            _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
            found, sizes_found = _search_stretches(stretches[sample], vocabulary)
            found, sizes_found = _spell_unknown(found, sizes_found, vocabulary)
        else:
            each = [np.fromiter(stream_ids(chars[s : s + length], vocabulary), dtype=np.int32) for s in starts[rows]]
            found, sizes_found, which = np.concatenate(each), np.array([len(e) for e in each]), np.arange(len(rows))
        places = np.cumsum(sizes_found) - sizes_found + filled
        offsets[rows], counts[rows] = places[which], sizes_found[which]
        ids_of.append(found)
        filled += len(found)
    ids = np.concatenate(ids_of)
    before = np.cumsum(counts) - counts
    ids = ids[np.repeat(offsets - before, counts) + np.arange(int(counts.sum()))]
    owner = np.repeat(np.arange(len(texts)), sizes)[starts]
    return ids.astype(np.int32), np.bincount(owner, counts, minlength=len(texts)).astype(np.int64)


def decode_ids(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the end of each text (with a leading 0)."""
    lengths = np.diff(vocabulary.byte_ends)[ids]
    places = np.cumsum(lengths)
    data = vocabulary.bytes[
        np.repeat(vocabulary.byte_ends[ids] - places + lengths, lengths) + np.arange(int(places[-1]) if len(ids) else 0)
    ]
    ends = np.concatenate([[0], np.concatenate([[0], places])[np.cumsum(counts)]])
    # Each text was encoded behind one blank.
    lead = np.zeros(len(data), dtype=bool)
    starts = ends[:-1][np.diff(ends) > 0]
    lead[starts] = data[starts] == ord(" ")
    return data[~lead], ends - np.concatenate([[0], np.cumsum(lead)])[ends]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows with about _BLOCK_CHARS bytes each."""
    sizes = np.cumsum([0 if n is None else n for n in pc.binary_length(texts).to_pylist()])
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, done + _BLOCK_CHARS)))
        yield texts.slice(at, stop - at)
        at = stop


def _encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        parts = [encode_texts(part.to_pylist(), vocabulary) for part in _slices(texts)]
        ends = np.concatenate([[0], *(counts for _, counts in parts)]).cumsum()
        ids = np.concatenate([np.empty(0, dtype=np.int32), *(ids for ids, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return encode


def _checked_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        done = []
        for part in _slices(texts):
            ids, counts = encode_texts(part.to_pylist(), vocabulary)
            given, places = text_buffers(part)
            data, ends = decode_ids(ids, counts, vocabulary)
            exact = np.array_equal(ends, places) and np.array_equal(data, given)
            same = [exact or data[a:b].tobytes() == given[c:d].tobytes()
                    for a, b, c, d in zip(ends[:-1], ends[1:], places[:-1], places[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
            done.append(pa.StructArray.from_arrays([lists, pa.array(same)], names=["ids", "exact"]))
        return pa.concat_arrays(done) if done else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("exact", pa.bool_())]))

    return encode


def _decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def decode(lists: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        data, ends = decode_ids(lists.flatten().to_numpy(), counts.astype(np.int64), vocabulary)
        return pa.StringArray.from_buffers(
            len(lists), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
        )

    return decode


def piece_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Ids of the best cut of a text; an empty array for null and empty texts."""
    return F.arrow_udf(_encoder(vocabulary), "array<int>").asNondeterministic()(text)


def checked_piece_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """(ids, exact): the ids of `piece_ids`, and whether decoding them gives back the text.

    Both directions run on one batch in one pass, so the ids are not sent to Spark and back for the check.
    """
    return F.arrow_udf(_checked_encoder(vocabulary), "struct<ids:array<int>,exact:boolean>").asNondeterministic()(text)


def piece_text(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text that `piece_ids` encoded; empty for null and empty arrays."""
    return F.arrow_udf(_decoder(vocabulary), "string").asNondeterministic()(ids)


def tokenizer_file(folder: str | None = None) -> str:
    """The model file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, n_pieces, ids, exact) for every document; `exact` tells that decoding gave back the text."""
    vocabulary = load_vocabulary(tokenizer_file())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = docs.select("doc_id", checked_piece_ids("text", vocabulary).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "exact")
