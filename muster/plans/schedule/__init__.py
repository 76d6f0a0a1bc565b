"""Sign-up calendars from the sites' web pages."""
