"""Sources: the order table, message topics, JDBC, the recorded order feed,
polled queries and generated range tables."""
