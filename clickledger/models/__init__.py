"""Models fitted to spend and user data, for bidding, budgeting and early campaign evaluation."""
