SELECT object_id, room, square AS area
FROM listing_rooms
LEFT JOIN (VALUES (1, 'Кухня'), (2, 'Гостиная'), (3, 'Туалет'), (4, 'Спальня')) kinds(code, room)
  ON code = room_type_id
WHERE object_id IN (SELECT id FROM listings)
