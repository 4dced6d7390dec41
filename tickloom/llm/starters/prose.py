"""Random filler text, deliberately meaningless so that models cannot use it as a signal."""

from random import Random

_ONSETS = "b br c ch d f g h l m n p pl r s sh st t th tr v w".split()
_RHYMES = "a al an ar e ea ed en er es i in ing ion is o on or ou u é ö".split()


def word(rng: Random) -> str:
    """Generate a pseudoword of one to three syllables."""
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_RHYMES) for _ in range(rng.randint(1, 3))
    )


def random_words(rng: Random, min_words: int, max_words: int) -> str:
    """Generate ``min_words`` to ``max_words`` pseudowords, capitalising the first."""
    return " ".join(
        word(rng) for _ in range(rng.randint(min_words, max_words))
    ).capitalize()
