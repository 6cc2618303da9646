"""Order data mining: customers who share accounts and products frequently bought together."""
