"""Apply or keep a history of the changes that cursor-based loads miss: late-arriving orders, status changes and edits."""
