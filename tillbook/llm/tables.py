"""Input tables and tokenizer vocabulary files for the text jobs."""

import os
from pathlib import Path

from tillbook.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    key=("doc_id",),
)
CONVERSATIONS = InputTable(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    key=("conv_id", "turn", "role", "text"),
)
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int", key=("vec_id",)
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))
