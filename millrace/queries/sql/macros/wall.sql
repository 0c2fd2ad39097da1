-- The local clock at an instant.
timezone('Europe/Berlin', timezone('UTC', $1))
