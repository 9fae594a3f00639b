"""Path resolution for tokenizer files."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`.

    The file is read on the driver and its contents are serialized with the tasks.
    """
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
