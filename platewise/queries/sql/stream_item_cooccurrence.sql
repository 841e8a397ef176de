SELECT item AS item_a, neighbor AS item_b, cooccurrence
FROM $item_weights
WHERE item <= neighbor
