"""Defaults describing the standard export used by the predefined queries."""

BASE = "case_base"
STATIC_TABLES = ("static_cb_0", "static_0")

# A feed outside the catalog. Its ordinals are not unique, so extra sort columns break ties for the last row.
UNVALIDATED_FEED = "tax_registry_c_1"
FEED_SORT_COLUMNS = ("num_group1", "levied_D", "levy_A", "levypayer_M")

# Cases from this week onward simulate applications that arrive after feature and model selection.
FIRST_NEW_WEEK = 78
IS_HISTORICAL_CASE = f"WEEK_NUM < {FIRST_NEW_WEEK}"
IS_NEW_CASE = f"WEEK_NUM >= {FIRST_NEW_WEEK}"
