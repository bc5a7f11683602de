"""Operators for preparing language-model training data: sharding, near-copy
detection in texts and embeddings, personal data, source mixing, token files,
fingerprints, language identification, token attribution and packing.

Each module holds one operator with its general interface, and the job that
applies it to the ``documents`` or ``embeddings`` table of a folder. Nothing
else in the library imports this subpackage."""
