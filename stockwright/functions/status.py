"""Status codes. A series or request that cannot be processed keeps its row, with a reason code."""

OK = "ok"
NOT_FOUND = "not_found"
INSUFFICIENT_HISTORY = "insufficient_history"
INVALID_PARAMETERS = "invalid_parameters"
UNSEEN_CATEGORY = "unseen_category"
NO_OVERLAP = "no_overlap"
