import weakref

import pyarrow as pa

from starmart.llm import queries
from starmart.llm.bpe import Vocabulary


def test_vocabulary_is_freed_after_use_without_cyclic_gc():
    vocabulary = Vocabulary(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    texts = pa.array(["some words to remember"])
    assert vocabulary.decode(vocabulary.encode(texts)) == texts
    vocabulary_ref = weakref.ref(vocabulary)
    del vocabulary
    assert vocabulary_ref() is None
