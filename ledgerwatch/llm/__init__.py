"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame. Shared
rules: a null text counts as an empty text; columns an operator adds replace
input columns of the same name; repeated rows are kept unless the operator's
purpose is to remove them.
"""

import sys

from ledgerwatch.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
