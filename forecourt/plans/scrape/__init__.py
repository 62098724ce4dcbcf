"""Parse landed web pages into raw listing rows in the lake."""
