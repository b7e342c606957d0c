"""Small test corpora. All languages, texts and addresses are synthetic."""

import re
from random import Random

from clickmere.llm.tables import SCHEMAS

DOCS_SCHEMA = SCHEMAS["documents"]
TEXTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "south": "bel dor fen gro hes lor pre sol ver zed".split(),
    "east": "ша ры до ве ли жу го пе".split(),
}


def prose(seed, n_words=120, lang="north"):
    """Generate random sentences in which about a third of the words are one-syllable stop words."""
    rng, syllables = Random(seed), SYLLABLES[lang]
    syllable_counts = rng.choices([1, 3, 4], k=n_words)
    words = ["".join(rng.choices(syllables, k=count)) for count in syllable_counts]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_multilingual_text(bytes_per_language):
    """Generate text with an equal share of bytes in each language."""
    parts = (
        prose(1, bytes_per_language, lang).encode()[:bytes_per_language]
        for lang in SYLLABLES
    )
    return " ".join(part.decode(errors="ignore") for part in parts)


def make_document(doc_id, text, lang="north"):
    """Build a row of the ``documents`` table."""
    return (doc_id, text, lang, "web", len(text or ""))


def make_clean_documents(docs_per_language=20):
    """Generate clean documents in every language, with IDs starting at 1,000."""
    langs = list(SYLLABLES) * docs_per_language
    return [
        make_document(i, prose(i, lang=lang), lang)
        for i, lang in enumerate(langs, 1_000)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
