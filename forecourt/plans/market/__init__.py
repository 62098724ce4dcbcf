"""Market analytics on listings: price trends, turnover, comparable cars and reposts."""
