"""Operators that turn raw texts, chats and embeddings into training data for language models.

Documents have the columns `doc_id` and `text`; embeddings have `vec_id` and `embedding`. Operators that add
columns overwrite input columns of the same name and pass all others through. Nothing else in the
library depends on this package.
"""

from ridegauge.tasks import register_module_by_value

register_module_by_value(__name__)
