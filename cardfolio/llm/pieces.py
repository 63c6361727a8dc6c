"""Whole texts as token ids, by encoding each distinct piece between spaces once.

No token spans the place before a space that a word follows, so the ids of a text are those of its pieces in a row.
Arrow splits the texts and finds the distinct pieces; only pieces not seen before reach the tokenizer, and their ids are
kept in a dictionary of bounded size.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardfolio.llm.common import gather_runs, kept_between_tasks, starts

#: Unicode white space, as the tokenizers' patterns take it.
WHITE = "\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
CUT = "\x01"
#: Texts that stay whole: those with a space inside a longer run of white space, or with the cut mark itself.
STAYS_WHOLE = f"[{WHITE}] ([{WHITE}]|$)|{CUT}"
#: Cuts within a piece, which no token spans either: after a word, before an ASCII sign other than the bar, which
#: special strings have inside, and around a line end.  The lower-case form of U+0130 ends in a mark, which belongs to the
#: sign after it.
AFTER_WORD = r"(\pN|[^\PL\x{130}])([!-/:-@\[-`{}~])"
LINE_END = f"([^{WHITE}])\n([^{WHITE}])"
#: Pieces of letters alone, which need no normalising or splitting before the merges.
LETTERS = {False: "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$", True: "^[a-zß-öø-ÿ]+$"}
KEPT_PIECES = 400_000
LONGEST_KEPT = 48
#: Pieces that the tokenizer takes at once; what it tells of each token takes far more memory than the ids.
AT_ONCE = 5_000


def split_pieces(texts: pa.Array, folds: bool = False, whole_if: str = "") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces, the piece numbers of all texts in a row, and each text's number of pieces.

    A piece holds the space before it.  ``folds``: the tokenizer ignores case and white space, so that pieces lose both.
    A text in which the pattern ``whole_if`` is found stays one piece as it is.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if folds:
        cut = pc.ascii_lower(pc.replace_substring(pc.replace_substring(texts, " ", CUT), "\n", CUT))
    else:
        cut = pc.replace_substring(texts, " ", f"{CUT} ")
        cut = pc.replace_substring_regex(cut, LINE_END, f"\\1{CUT}\n{CUT}\\2")
    cut = pc.replace_substring_regex(cut, AFTER_WORD, f"\\1{CUT}\\2")
    return cut_pieces(texts, cut, pc.match_substring_regex(texts, (CUT if folds else STAYS_WHOLE) + whole_if))


def cut_pieces(texts: pa.Array, cut: pa.Array, whole: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at the marks in ``cut``, but for those that are to stay ``whole``; gives what split_pieces does."""
    parts = pc.split_pattern(pc.if_else(whole, "", cut), CUT)
    offsets = parts.offsets.to_numpy()
    flat = parts.flatten().dictionary_encode()
    codes, pieces = flat.indices.to_numpy().astype(np.int64), flat.dictionary
    if pc.any(whole).as_py():
        picked = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        codes[offsets[picked]] = len(pieces) + np.arange(len(picked))
        pieces = pa.concat_arrays([pieces, texts.take(pa.array(picked))])
    return pieces, codes, np.diff(offsets)


class PieceEncoder:
    """Token ids of whole texts, as the tokenizer gives them without added special tokens."""

    def __init__(self, tokenizer_json: str, most_kept: int | None = None):
        self.most_kept = most_kept or KEPT_PIECES
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        told = json.loads(tokenizer_json)
        self.folds = "Lowercase" in json.dumps(told["normalizer"]) and "Removed" in json.dumps(told["pre_tokenizer"])
        self.whole_if = "".join(f"|(?i:{re.escape(t['content'])})" for t in told["added_tokens"]) if self.folds else ""
        as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.merges_only = Tokenizer.from_str(json.dumps(
            told | {"normalizer": None, "pre_tokenizer": as_bytes, "post_processor": None, "added_tokens": []}))
        self.kept: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row as unsigned 32-bit integers, and each text's number of ids."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        distinct, codes, per_text = split_pieces(texts, self.folds, self.whole_if)
        pieces = distinct.to_pylist()
        found = list(map(self.kept.get, pieces))
        missing = np.array([i for i, x in enumerate(found) if x is None], np.int64)
        if len(self.kept) + len(missing) > self.most_kept:  # those in use stay
            self.kept = {piece: ids for piece, ids in zip(pieces, found) if ids is not None}
        plain = pc.match_substring_regex(distinct.take(missing), LETTERS[self.folds]).to_numpy(zero_copy_only=False)
        for tokenizer, picked in ((self.merges_only, missing[plain].tolist()), (self.tokenizer, missing[~plain].tolist())):
            for some in (picked[i:i + AT_ONCE] for i in range(0, len(picked), AT_ONCE)):
                for i, ids in zip(some, self._ids(tokenizer, [pieces[i] for i in some])):
                    found[i] = ids
                    if len(pieces[i]) <= LONGEST_KEPT:
                        self.kept[pieces[i]] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, lengths = gather_runs(np.frombuffer(b"".join(found), np.uint32), starts(sizes), codes)
        ends = starts(lengths)[starts(per_text)]
        return ids, np.diff(ends)

    @staticmethod
    def _ids(tokenizer: Tokenizer, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        coded = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32).tobytes()
        ends = (4 * starts(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(pieces)))).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


def piece_encoder(tokenizer_json: str, most_kept: int | None = None) -> PieceEncoder:
    """One encoder for each Python worker, so that tasks share the pieces already encoded."""
    return kept_between_tasks((tokenizer_json, most_kept), lambda: PieceEncoder(tokenizer_json, most_kept))
