"""Voters (labelling functions) for the toxicity model, and the text cues they match.

A cue is a regex pattern or a stem. A stem is a word prefix; a trailing space marks a whole word.
In addition to the built-in voters defined here, more are induced from labelled documents so that
the model covers languages and slang missing from these lexicons.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationflow.llm.batches import (
    PUNCTUATION_TO_SPACE,
    count_distinct_pairs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_words,
)

# Common insults and profanity, by category and language.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass idiot idiotic idiots imbecile moron morons stupid",
    "contempt": "clown clowns freak jerk loser losers pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage scum scumbag trash vermin vile",
    "swearing": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit",
    "french": "abruti connard connasse crétin imbécile merde ordure putain salaud",
    "german": "abschaum arschloch dummkopf mistkerl scheiße trottel vollidiot",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}
# Common abusive phrases, in RE2 syntax.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are) (?:such an? |an? |so )?(?:fool|idiot|joke|stupid|ugly)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|hope you die|i(?:'ll| will) (?:kill|hurt|beat) you)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+tch|a[$*]{2}hole)",
}

# Cap on hits per stem per text, since further hits add no signal.
_SATURATION = 3
_STEM_LENGTHS = range(3, 9)
_MIN_REFUTING_ROWS = 3
_MIN_PRECISION = 0.8
# About one stem in a million reaches this log-likelihood ratio by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 12.0


@dataclass(frozen=True)
class Voter:
    """Votes toxic if a text has ``least`` or more hits of ``cues``, and abstains otherwise."""

    name: str
    cues: tuple[int, ...]
    least: int = 1


class StemmedTexts:
    """A batch of texts split into words for stem extraction and counting."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, PUNCTUATION_TO_SPACE)
        self.n_words = words.lengths
        self._every = lengths_to_parent_indices(words.lengths), words.codes
        self._distinct = count_distinct_pairs(*self._every)[:2]
        self._words = pc.binary_join_element_wise(
            words.vocabulary.cast(pa.string()), "", " "
        )

    def stems(self) -> Iterator[pa.Array]:
        """Yield whole words, then their prefixes at each stem length (null if too short)."""
        yield self._words
        lengths = pc.utf8_length(self._words)
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self._words, 0, length)
            yield pc.if_else(pc.greater(lengths, length), prefixes, None)

    def hits(self, stem_ids: pa.Array, repeats: bool = False) -> tuple[np.ndarray, ...]:
        """Return row indices, stem ids and capped counts, given a stem id or null for each word.

        Each word counts once per text unless ``repeats`` is true.
        """
        rows, codes = self._every if repeats else self._distinct
        matches = stem_ids.fill_null(-1).to_numpy()[codes]
        rows, stem_ids, counts = count_distinct_pairs(
            rows[matches >= 0], matches[matches >= 0]
        )
        return rows, stem_ids, np.minimum(counts, _SATURATION)


@dataclass(frozen=True)
class Cues:
    """Assigns consecutive cue ids to ``patterns``, then lexicon ``stems``, then mined ``stems``."""

    patterns: tuple[str, ...]
    stems: tuple[str, ...]
    written_voters: tuple[Voter, ...]
    first_mined: int

    @classmethod
    def including(cls, mined_stems: Sequence[str]) -> "Cues":
        lexicons = {
            name: [f"{word} " for word in text.split()]
            for name, text in LEXICONS.items()
        }
        lexicon_stems = dict.fromkeys(chain(*lexicons.values()))
        cue_ids = {
            stem: cue_id for cue_id, stem in enumerate(lexicon_stems, len(PATTERNS))
        }
        voters = (
            *[Voter(name, (cue_id,)) for cue_id, name in enumerate(PATTERNS)],
            *[
                Voter(name, tuple(map(cue_ids.get, stems)))
                for name, stems in lexicons.items()
            ],
            Voter("two listed words", tuple(cue_ids.values()), 2),
        )
        stems = tuple(lexicon_stems | dict.fromkeys(mined_stems))
        return cls(
            tuple(PATTERNS.values()), stems, voters, len(PATTERNS) + len(lexicon_stems)
        )

    def __len__(self) -> int:
        return len(self.patterns) + len(self.stems)

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and sorted cue ids, with one entry per hit."""
        stemmed = StemmedTexts(texts)
        stems = pa.array(self.stems, pa.string())
        hits = []
        for cue_id, pattern in enumerate(self.patterns):
            rows = np.flatnonzero(pc.match_substring_regex(texts, pattern))
            hits.append(rows << 32 | cue_id)
        n_lexicon_stems = self.first_mined - len(self.patterns)
        lexicon_ids = pc.index_in(next(stemmed.stems()), stems[:n_lexicon_stems])
        rows, stem_ids, counts = stemmed.hits(lexicon_ids, repeats=True)
        hits.append(np.repeat(rows << 32 | stem_ids + len(self.patterns), counts))
        for prefixes in stemmed.stems():
            rows, stem_ids, counts = stemmed.hits(
                pc.index_in(prefixes, stems[n_lexicon_stems:])
            )
            hits.append(np.repeat(rows << 32 | stem_ids + self.first_mined, counts))
        hits = np.sort(np.concatenate(hits))
        offsets = lengths_to_offsets(
            np.bincount(hits >> 32, minlength=len(texts))
        ).astype(np.int32)
        return stemmed.n_words, pa.ListArray.from_arrays(offsets, hits.astype(np.int32))


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio against hits being proportional to text length."""
    eps = 1e-12
    total = np.maximum(toxic + clean, eps)
    ratio = toxic * np.log(np.maximum(toxic, eps) / (total * toxic_share))
    ratio += clean * np.log(np.maximum(clean, eps) / (total * (1 - toxic_share)))
    return np.where(toxic > total * toxic_share, ratio, 0)


def is_significantly_toxic(
    toxic: np.ndarray, clean: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return whether the share of toxic hits is significantly higher than ``toxic_share``."""
    return _log_likelihood_ratio(toxic, clean, toxic_share) >= _MIN_LOG_LIKELIHOOD_RATIO


def choose_voters(cues: Cues, sample: pa.Table, max_induced: int) -> list[Voter]:
    """Return the built-in voters plus voters induced from mined stems.

    ``sample`` has the columns ``label``, ``n_words`` and ``cues``. A lexicon word is dropped if it
    mostly occurs in clean rows, as it may be harmless in another language. Induction is greedy:
    each step picks the high-precision voter that best covers the remaining toxic rows, so other
    words from a heavily duplicated toxic text do not become voters.
    """
    cue_lists = sample["cues"].combine_chunks()
    n_words = sample["n_words"].to_numpy() + 1
    rows, cue_ids, counts = count_distinct_pairs(
        cue_lists.value_parent_indices().to_numpy(), cue_lists.flatten().to_numpy()
    )
    is_toxic = sample["label"].to_numpy() == 1

    def fires(voter: Voter) -> np.ndarray:
        return (
            np.bincount(rows, counts * np.isin(cue_ids, voter.cues), len(is_toxic))
            >= voter.least
        )

    def sum_by_cue(weights: np.ndarray) -> np.ndarray:
        return np.bincount(cue_ids, weights, len(cues))[cues.first_mined :]

    def score_candidates(min_hits: int) -> np.ndarray:
        fired = counts >= min_hits
        is_clean = ~is_toxic[rows]
        is_precise = sum_by_cue(fired & ~is_clean) >= _MIN_PRECISION * sum_by_cue(fired)
        newly_covered = fired & uncovered[rows]
        toxic_share = n_words[uncovered].sum() / n_words[uncovered | ~is_toxic].sum()
        llr = _log_likelihood_ratio(
            sum_by_cue(counts * newly_covered),
            sum_by_cue(counts * (fired & is_clean)),
            toxic_share,
        )
        return llr * is_precise * (sum_by_cue(newly_covered) >= 2)

    net_support = np.bincount(cue_ids, np.where(is_toxic[rows], 1, -1), len(cues))
    builtin_voters = [
        replace(
            voter,
            cues=tuple(
                cue for cue in voter.cues if net_support[cue] > -_MIN_REFUTING_ROWS
            ),
        )
        for voter in cues.written_voters
    ]
    induced_voters, uncovered = [], is_toxic & ~fires(builtin_voters[-1])
    while len(induced_voters) < max_induced and uncovered.any() and not is_toxic.all():
        scores = np.stack([score_candidates(1), score_candidates(2)])
        if scores.max(initial=0) < _MIN_LOG_LIKELIHOOD_RATIO:
            break
        threshold_index, mined_index = map(
            int, np.unravel_index(scores.argmax(), scores.shape)
        )
        cue = cues.first_mined + mined_index
        name = f"{threshold_index + 1} of {cues.stems[cue - len(cues.patterns)]!r}"
        induced_voters.append(Voter(name, (cue,), threshold_index + 1))
        uncovered &= ~fires(induced_voters[-1])
    induced_cues = tuple(sorted({voter.cues[0] for voter in induced_voters}))
    return [
        *builtin_voters,
        *induced_voters,
        Voter("two induced words", induced_cues, 2),
    ]
