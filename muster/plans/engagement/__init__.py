"""Member engagement: retention, lapsed members, idle leaders and home sites."""
