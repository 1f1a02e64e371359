SELECT unnest(['all', 'food', 'love', 'shop', 'sport']) AS theme,
    unnest([NULL, 'Food', 'Love', 'Shop', 'Sport']) AS form_value
