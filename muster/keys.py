"""Key columns of the library's core entities. Ids are scoped to their region."""

MEMBER_KEY = ["region", "member_id"]
SITE_DAY_KEY = ["region", "site_id", "bd_date"]
# One member's attendance at one site on one day.
POST_KEY = [*SITE_DAY_KEY, "member_id"]
