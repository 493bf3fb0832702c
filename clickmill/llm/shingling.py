"""Word shingles (n-grams) for comparing text similarity."""


def shingles(data: bytes, n_words: int) -> set[bytes]:
    """Return the distinct shingles of `n_words` words, lowercasing ASCII letters only.

    A non-blank text with fewer than `n_words` words produces a single shingle.
    """
    words = data.lower().split()
    return set(
        map(b" ".join, zip(*(words[n:] for n in range(min(n_words, len(words))))))
    )
