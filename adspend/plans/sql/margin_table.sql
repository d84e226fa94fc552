SELECT snapshot_id::BIGINT AS snapshot_id, AdvertisersID, margin FROM margins
