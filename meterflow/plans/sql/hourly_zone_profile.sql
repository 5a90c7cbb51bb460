WITH clean AS (
  SELECT pickup_ts, dropoff_ts, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, passenger_count
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
),
rows AS (SELECT strftime(pickup_ts, '%Y-%m-%d-%H') AS hour, pu_location_id, payment_type, tip_amount FROM clean),
h AS (SELECT hour, count(*) AS trips, avg(tip_amount) AS avg_tip, stddev_pop(tip_amount) AS stddev_tip FROM rows GROUP BY hour),
z AS (SELECT hour, pu_location_id, count(*) AS n FROM rows GROUP BY hour, pu_location_id),
p AS (SELECT hour, payment_type, count(*) AS n FROM rows GROUP BY hour, payment_type),
best AS (SELECT hour, min(payment_type) AS pref_payment FROM (
           SELECT hour, payment_type, n, max(n) OVER (PARTITION BY hour) AS mx FROM p) WHERE n = mx GROUP BY hour)
SELECT h.hour,
       coalesce(max(CASE WHEN z.pu_location_id = 1 THEN z.n END), 0) / max(h.trips) AS perc_PU1,
       coalesce(max(CASE WHEN z.pu_location_id = 2 THEN z.n END), 0) / max(h.trips) AS perc_PU2,
       coalesce(max(CASE WHEN z.pu_location_id = 3 THEN z.n END), 0) / max(h.trips) AS perc_PU3,
       coalesce(max(CASE WHEN z.pu_location_id = 4 THEN z.n END), 0) / max(h.trips) AS perc_PU4,
       coalesce(max(CASE WHEN z.pu_location_id = 5 THEN z.n END), 0) / max(h.trips) AS perc_PU5,
       coalesce(max(CASE WHEN z.pu_location_id = 6 THEN z.n END), 0) / max(h.trips) AS perc_PU6,
       coalesce(max(CASE WHEN z.pu_location_id = 7 THEN z.n END), 0) / max(h.trips) AS perc_PU7,
       coalesce(max(CASE WHEN z.pu_location_id = 8 THEN z.n END), 0) / max(h.trips) AS perc_PU8,
       coalesce(max(CASE WHEN z.pu_location_id = 9 THEN z.n END), 0) / max(h.trips) AS perc_PU9,
       coalesce(max(CASE WHEN z.pu_location_id = 10 THEN z.n END), 0) / max(h.trips) AS perc_PU10,
       coalesce(max(CASE WHEN z.pu_location_id = 11 THEN z.n END), 0) / max(h.trips) AS perc_PU11,
       coalesce(max(CASE WHEN z.pu_location_id = 12 THEN z.n END), 0) / max(h.trips) AS perc_PU12,
       coalesce(max(CASE WHEN z.pu_location_id = 13 THEN z.n END), 0) / max(h.trips) AS perc_PU13,
       coalesce(max(CASE WHEN z.pu_location_id = 14 THEN z.n END), 0) / max(h.trips) AS perc_PU14,
       coalesce(max(CASE WHEN z.pu_location_id = 15 THEN z.n END), 0) / max(h.trips) AS perc_PU15,
       coalesce(max(CASE WHEN z.pu_location_id = 16 THEN z.n END), 0) / max(h.trips) AS perc_PU16,
       coalesce(max(CASE WHEN z.pu_location_id = 17 THEN z.n END), 0) / max(h.trips) AS perc_PU17,
       coalesce(max(CASE WHEN z.pu_location_id = 18 THEN z.n END), 0) / max(h.trips) AS perc_PU18,
       coalesce(max(CASE WHEN z.pu_location_id = 19 THEN z.n END), 0) / max(h.trips) AS perc_PU19,
       coalesce(max(CASE WHEN z.pu_location_id = 20 THEN z.n END), 0) / max(h.trips) AS perc_PU20,
       coalesce(max(CASE WHEN z.pu_location_id = 21 THEN z.n END), 0) / max(h.trips) AS perc_PU21,
       coalesce(max(CASE WHEN z.pu_location_id = 22 THEN z.n END), 0) / max(h.trips) AS perc_PU22,
       coalesce(max(CASE WHEN z.pu_location_id = 23 THEN z.n END), 0) / max(h.trips) AS perc_PU23,
       coalesce(max(CASE WHEN z.pu_location_id = 24 THEN z.n END), 0) / max(h.trips) AS perc_PU24,
       coalesce(max(CASE WHEN z.pu_location_id = 25 THEN z.n END), 0) / max(h.trips) AS perc_PU25,
       coalesce(max(CASE WHEN z.pu_location_id = 26 THEN z.n END), 0) / max(h.trips) AS perc_PU26,
       coalesce(max(CASE WHEN z.pu_location_id = 27 THEN z.n END), 0) / max(h.trips) AS perc_PU27,
       coalesce(max(CASE WHEN z.pu_location_id = 28 THEN z.n END), 0) / max(h.trips) AS perc_PU28,
       coalesce(max(CASE WHEN z.pu_location_id = 29 THEN z.n END), 0) / max(h.trips) AS perc_PU29,
       coalesce(max(CASE WHEN z.pu_location_id = 30 THEN z.n END), 0) / max(h.trips) AS perc_PU30,
       coalesce(max(CASE WHEN z.pu_location_id = 31 THEN z.n END), 0) / max(h.trips) AS perc_PU31,
       coalesce(max(CASE WHEN z.pu_location_id = 32 THEN z.n END), 0) / max(h.trips) AS perc_PU32,
       coalesce(max(CASE WHEN z.pu_location_id = 33 THEN z.n END), 0) / max(h.trips) AS perc_PU33,
       coalesce(max(CASE WHEN z.pu_location_id = 34 THEN z.n END), 0) / max(h.trips) AS perc_PU34,
       coalesce(max(CASE WHEN z.pu_location_id = 35 THEN z.n END), 0) / max(h.trips) AS perc_PU35,
       coalesce(max(CASE WHEN z.pu_location_id = 36 THEN z.n END), 0) / max(h.trips) AS perc_PU36,
       coalesce(max(CASE WHEN z.pu_location_id = 37 THEN z.n END), 0) / max(h.trips) AS perc_PU37,
       coalesce(max(CASE WHEN z.pu_location_id = 38 THEN z.n END), 0) / max(h.trips) AS perc_PU38,
       coalesce(max(CASE WHEN z.pu_location_id = 39 THEN z.n END), 0) / max(h.trips) AS perc_PU39,
       coalesce(max(CASE WHEN z.pu_location_id = 40 THEN z.n END), 0) / max(h.trips) AS perc_PU40,
       coalesce(max(CASE WHEN z.pu_location_id = 41 THEN z.n END), 0) / max(h.trips) AS perc_PU41,
       coalesce(max(CASE WHEN z.pu_location_id = 42 THEN z.n END), 0) / max(h.trips) AS perc_PU42,
       coalesce(max(CASE WHEN z.pu_location_id = 43 THEN z.n END), 0) / max(h.trips) AS perc_PU43,
       coalesce(max(CASE WHEN z.pu_location_id = 44 THEN z.n END), 0) / max(h.trips) AS perc_PU44,
       coalesce(max(CASE WHEN z.pu_location_id = 45 THEN z.n END), 0) / max(h.trips) AS perc_PU45,
       coalesce(max(CASE WHEN z.pu_location_id = 46 THEN z.n END), 0) / max(h.trips) AS perc_PU46,
       coalesce(max(CASE WHEN z.pu_location_id = 47 THEN z.n END), 0) / max(h.trips) AS perc_PU47,
       coalesce(max(CASE WHEN z.pu_location_id = 48 THEN z.n END), 0) / max(h.trips) AS perc_PU48,
       coalesce(max(CASE WHEN z.pu_location_id = 49 THEN z.n END), 0) / max(h.trips) AS perc_PU49,
       coalesce(max(CASE WHEN z.pu_location_id = 50 THEN z.n END), 0) / max(h.trips) AS perc_PU50,
       coalesce(max(CASE WHEN z.pu_location_id = 51 THEN z.n END), 0) / max(h.trips) AS perc_PU51,
       coalesce(max(CASE WHEN z.pu_location_id = 52 THEN z.n END), 0) / max(h.trips) AS perc_PU52,
       coalesce(max(CASE WHEN z.pu_location_id = 53 THEN z.n END), 0) / max(h.trips) AS perc_PU53,
       coalesce(max(CASE WHEN z.pu_location_id = 54 THEN z.n END), 0) / max(h.trips) AS perc_PU54,
       coalesce(max(CASE WHEN z.pu_location_id = 55 THEN z.n END), 0) / max(h.trips) AS perc_PU55,
       coalesce(max(CASE WHEN z.pu_location_id = 56 THEN z.n END), 0) / max(h.trips) AS perc_PU56,
       coalesce(max(CASE WHEN z.pu_location_id = 57 THEN z.n END), 0) / max(h.trips) AS perc_PU57,
       coalesce(max(CASE WHEN z.pu_location_id = 58 THEN z.n END), 0) / max(h.trips) AS perc_PU58,
       coalesce(max(CASE WHEN z.pu_location_id = 59 THEN z.n END), 0) / max(h.trips) AS perc_PU59,
       coalesce(max(CASE WHEN z.pu_location_id = 60 THEN z.n END), 0) / max(h.trips) AS perc_PU60,
       coalesce(max(CASE WHEN z.pu_location_id = 61 THEN z.n END), 0) / max(h.trips) AS perc_PU61,
       coalesce(max(CASE WHEN z.pu_location_id = 62 THEN z.n END), 0) / max(h.trips) AS perc_PU62,
       coalesce(max(CASE WHEN z.pu_location_id = 63 THEN z.n END), 0) / max(h.trips) AS perc_PU63,
       coalesce(max(CASE WHEN z.pu_location_id = 64 THEN z.n END), 0) / max(h.trips) AS perc_PU64,
       coalesce(max(CASE WHEN z.pu_location_id = 65 THEN z.n END), 0) / max(h.trips) AS perc_PU65,
       coalesce(max(CASE WHEN z.pu_location_id = 66 THEN z.n END), 0) / max(h.trips) AS perc_PU66,
       coalesce(max(CASE WHEN z.pu_location_id = 67 THEN z.n END), 0) / max(h.trips) AS perc_PU67,
       coalesce(max(CASE WHEN z.pu_location_id = 68 THEN z.n END), 0) / max(h.trips) AS perc_PU68,
       coalesce(max(CASE WHEN z.pu_location_id = 69 THEN z.n END), 0) / max(h.trips) AS perc_PU69,
       coalesce(max(CASE WHEN z.pu_location_id = 70 THEN z.n END), 0) / max(h.trips) AS perc_PU70,
       coalesce(max(CASE WHEN z.pu_location_id = 71 THEN z.n END), 0) / max(h.trips) AS perc_PU71,
       coalesce(max(CASE WHEN z.pu_location_id = 72 THEN z.n END), 0) / max(h.trips) AS perc_PU72,
       coalesce(max(CASE WHEN z.pu_location_id = 73 THEN z.n END), 0) / max(h.trips) AS perc_PU73,
       coalesce(max(CASE WHEN z.pu_location_id = 74 THEN z.n END), 0) / max(h.trips) AS perc_PU74,
       coalesce(max(CASE WHEN z.pu_location_id = 75 THEN z.n END), 0) / max(h.trips) AS perc_PU75,
       coalesce(max(CASE WHEN z.pu_location_id = 76 THEN z.n END), 0) / max(h.trips) AS perc_PU76,
       coalesce(max(CASE WHEN z.pu_location_id = 77 THEN z.n END), 0) / max(h.trips) AS perc_PU77,
       coalesce(max(CASE WHEN z.pu_location_id = 78 THEN z.n END), 0) / max(h.trips) AS perc_PU78,
       coalesce(max(CASE WHEN z.pu_location_id = 79 THEN z.n END), 0) / max(h.trips) AS perc_PU79,
       coalesce(max(CASE WHEN z.pu_location_id = 80 THEN z.n END), 0) / max(h.trips) AS perc_PU80,
       coalesce(max(CASE WHEN z.pu_location_id = 81 THEN z.n END), 0) / max(h.trips) AS perc_PU81,
       coalesce(max(CASE WHEN z.pu_location_id = 82 THEN z.n END), 0) / max(h.trips) AS perc_PU82,
       coalesce(max(CASE WHEN z.pu_location_id = 83 THEN z.n END), 0) / max(h.trips) AS perc_PU83,
       coalesce(max(CASE WHEN z.pu_location_id = 84 THEN z.n END), 0) / max(h.trips) AS perc_PU84,
       coalesce(max(CASE WHEN z.pu_location_id = 85 THEN z.n END), 0) / max(h.trips) AS perc_PU85,
       coalesce(max(CASE WHEN z.pu_location_id = 86 THEN z.n END), 0) / max(h.trips) AS perc_PU86,
       coalesce(max(CASE WHEN z.pu_location_id = 87 THEN z.n END), 0) / max(h.trips) AS perc_PU87,
       coalesce(max(CASE WHEN z.pu_location_id = 88 THEN z.n END), 0) / max(h.trips) AS perc_PU88,
       coalesce(max(CASE WHEN z.pu_location_id = 89 THEN z.n END), 0) / max(h.trips) AS perc_PU89,
       coalesce(max(CASE WHEN z.pu_location_id = 90 THEN z.n END), 0) / max(h.trips) AS perc_PU90,
       coalesce(max(CASE WHEN z.pu_location_id = 91 THEN z.n END), 0) / max(h.trips) AS perc_PU91,
       coalesce(max(CASE WHEN z.pu_location_id = 92 THEN z.n END), 0) / max(h.trips) AS perc_PU92,
       coalesce(max(CASE WHEN z.pu_location_id = 93 THEN z.n END), 0) / max(h.trips) AS perc_PU93,
       coalesce(max(CASE WHEN z.pu_location_id = 94 THEN z.n END), 0) / max(h.trips) AS perc_PU94,
       coalesce(max(CASE WHEN z.pu_location_id = 95 THEN z.n END), 0) / max(h.trips) AS perc_PU95,
       coalesce(max(CASE WHEN z.pu_location_id = 96 THEN z.n END), 0) / max(h.trips) AS perc_PU96,
       coalesce(max(CASE WHEN z.pu_location_id = 97 THEN z.n END), 0) / max(h.trips) AS perc_PU97,
       coalesce(max(CASE WHEN z.pu_location_id = 98 THEN z.n END), 0) / max(h.trips) AS perc_PU98,
       coalesce(max(CASE WHEN z.pu_location_id = 99 THEN z.n END), 0) / max(h.trips) AS perc_PU99,
       coalesce(max(CASE WHEN z.pu_location_id = 100 THEN z.n END), 0) / max(h.trips) AS perc_PU100,
       coalesce(max(CASE WHEN z.pu_location_id = 101 THEN z.n END), 0) / max(h.trips) AS perc_PU101,
       coalesce(max(CASE WHEN z.pu_location_id = 102 THEN z.n END), 0) / max(h.trips) AS perc_PU102,
       coalesce(max(CASE WHEN z.pu_location_id = 103 THEN z.n END), 0) / max(h.trips) AS perc_PU103,
       coalesce(max(CASE WHEN z.pu_location_id = 104 THEN z.n END), 0) / max(h.trips) AS perc_PU104,
       coalesce(max(CASE WHEN z.pu_location_id = 105 THEN z.n END), 0) / max(h.trips) AS perc_PU105,
       coalesce(max(CASE WHEN z.pu_location_id = 106 THEN z.n END), 0) / max(h.trips) AS perc_PU106,
       coalesce(max(CASE WHEN z.pu_location_id = 107 THEN z.n END), 0) / max(h.trips) AS perc_PU107,
       coalesce(max(CASE WHEN z.pu_location_id = 108 THEN z.n END), 0) / max(h.trips) AS perc_PU108,
       coalesce(max(CASE WHEN z.pu_location_id = 109 THEN z.n END), 0) / max(h.trips) AS perc_PU109,
       coalesce(max(CASE WHEN z.pu_location_id = 110 THEN z.n END), 0) / max(h.trips) AS perc_PU110,
       coalesce(max(CASE WHEN z.pu_location_id = 111 THEN z.n END), 0) / max(h.trips) AS perc_PU111,
       coalesce(max(CASE WHEN z.pu_location_id = 112 THEN z.n END), 0) / max(h.trips) AS perc_PU112,
       coalesce(max(CASE WHEN z.pu_location_id = 113 THEN z.n END), 0) / max(h.trips) AS perc_PU113,
       coalesce(max(CASE WHEN z.pu_location_id = 114 THEN z.n END), 0) / max(h.trips) AS perc_PU114,
       coalesce(max(CASE WHEN z.pu_location_id = 115 THEN z.n END), 0) / max(h.trips) AS perc_PU115,
       coalesce(max(CASE WHEN z.pu_location_id = 116 THEN z.n END), 0) / max(h.trips) AS perc_PU116,
       coalesce(max(CASE WHEN z.pu_location_id = 117 THEN z.n END), 0) / max(h.trips) AS perc_PU117,
       coalesce(max(CASE WHEN z.pu_location_id = 118 THEN z.n END), 0) / max(h.trips) AS perc_PU118,
       coalesce(max(CASE WHEN z.pu_location_id = 119 THEN z.n END), 0) / max(h.trips) AS perc_PU119,
       coalesce(max(CASE WHEN z.pu_location_id = 120 THEN z.n END), 0) / max(h.trips) AS perc_PU120,
       coalesce(max(CASE WHEN z.pu_location_id = 121 THEN z.n END), 0) / max(h.trips) AS perc_PU121,
       coalesce(max(CASE WHEN z.pu_location_id = 122 THEN z.n END), 0) / max(h.trips) AS perc_PU122,
       coalesce(max(CASE WHEN z.pu_location_id = 123 THEN z.n END), 0) / max(h.trips) AS perc_PU123,
       coalesce(max(CASE WHEN z.pu_location_id = 124 THEN z.n END), 0) / max(h.trips) AS perc_PU124,
       coalesce(max(CASE WHEN z.pu_location_id = 125 THEN z.n END), 0) / max(h.trips) AS perc_PU125,
       coalesce(max(CASE WHEN z.pu_location_id = 126 THEN z.n END), 0) / max(h.trips) AS perc_PU126,
       coalesce(max(CASE WHEN z.pu_location_id = 127 THEN z.n END), 0) / max(h.trips) AS perc_PU127,
       coalesce(max(CASE WHEN z.pu_location_id = 128 THEN z.n END), 0) / max(h.trips) AS perc_PU128,
       coalesce(max(CASE WHEN z.pu_location_id = 129 THEN z.n END), 0) / max(h.trips) AS perc_PU129,
       coalesce(max(CASE WHEN z.pu_location_id = 130 THEN z.n END), 0) / max(h.trips) AS perc_PU130,
       coalesce(max(CASE WHEN z.pu_location_id = 131 THEN z.n END), 0) / max(h.trips) AS perc_PU131,
       coalesce(max(CASE WHEN z.pu_location_id = 132 THEN z.n END), 0) / max(h.trips) AS perc_PU132,
       coalesce(max(CASE WHEN z.pu_location_id = 133 THEN z.n END), 0) / max(h.trips) AS perc_PU133,
       coalesce(max(CASE WHEN z.pu_location_id = 134 THEN z.n END), 0) / max(h.trips) AS perc_PU134,
       coalesce(max(CASE WHEN z.pu_location_id = 135 THEN z.n END), 0) / max(h.trips) AS perc_PU135,
       coalesce(max(CASE WHEN z.pu_location_id = 136 THEN z.n END), 0) / max(h.trips) AS perc_PU136,
       coalesce(max(CASE WHEN z.pu_location_id = 137 THEN z.n END), 0) / max(h.trips) AS perc_PU137,
       coalesce(max(CASE WHEN z.pu_location_id = 138 THEN z.n END), 0) / max(h.trips) AS perc_PU138,
       coalesce(max(CASE WHEN z.pu_location_id = 139 THEN z.n END), 0) / max(h.trips) AS perc_PU139,
       coalesce(max(CASE WHEN z.pu_location_id = 140 THEN z.n END), 0) / max(h.trips) AS perc_PU140,
       coalesce(max(CASE WHEN z.pu_location_id = 141 THEN z.n END), 0) / max(h.trips) AS perc_PU141,
       coalesce(max(CASE WHEN z.pu_location_id = 142 THEN z.n END), 0) / max(h.trips) AS perc_PU142,
       coalesce(max(CASE WHEN z.pu_location_id = 143 THEN z.n END), 0) / max(h.trips) AS perc_PU143,
       coalesce(max(CASE WHEN z.pu_location_id = 144 THEN z.n END), 0) / max(h.trips) AS perc_PU144,
       coalesce(max(CASE WHEN z.pu_location_id = 145 THEN z.n END), 0) / max(h.trips) AS perc_PU145,
       coalesce(max(CASE WHEN z.pu_location_id = 146 THEN z.n END), 0) / max(h.trips) AS perc_PU146,
       coalesce(max(CASE WHEN z.pu_location_id = 147 THEN z.n END), 0) / max(h.trips) AS perc_PU147,
       coalesce(max(CASE WHEN z.pu_location_id = 148 THEN z.n END), 0) / max(h.trips) AS perc_PU148,
       coalesce(max(CASE WHEN z.pu_location_id = 149 THEN z.n END), 0) / max(h.trips) AS perc_PU149,
       coalesce(max(CASE WHEN z.pu_location_id = 150 THEN z.n END), 0) / max(h.trips) AS perc_PU150,
       coalesce(max(CASE WHEN z.pu_location_id = 151 THEN z.n END), 0) / max(h.trips) AS perc_PU151,
       coalesce(max(CASE WHEN z.pu_location_id = 152 THEN z.n END), 0) / max(h.trips) AS perc_PU152,
       coalesce(max(CASE WHEN z.pu_location_id = 153 THEN z.n END), 0) / max(h.trips) AS perc_PU153,
       coalesce(max(CASE WHEN z.pu_location_id = 154 THEN z.n END), 0) / max(h.trips) AS perc_PU154,
       coalesce(max(CASE WHEN z.pu_location_id = 155 THEN z.n END), 0) / max(h.trips) AS perc_PU155,
       coalesce(max(CASE WHEN z.pu_location_id = 156 THEN z.n END), 0) / max(h.trips) AS perc_PU156,
       coalesce(max(CASE WHEN z.pu_location_id = 157 THEN z.n END), 0) / max(h.trips) AS perc_PU157,
       coalesce(max(CASE WHEN z.pu_location_id = 158 THEN z.n END), 0) / max(h.trips) AS perc_PU158,
       coalesce(max(CASE WHEN z.pu_location_id = 159 THEN z.n END), 0) / max(h.trips) AS perc_PU159,
       coalesce(max(CASE WHEN z.pu_location_id = 160 THEN z.n END), 0) / max(h.trips) AS perc_PU160,
       coalesce(max(CASE WHEN z.pu_location_id = 161 THEN z.n END), 0) / max(h.trips) AS perc_PU161,
       coalesce(max(CASE WHEN z.pu_location_id = 162 THEN z.n END), 0) / max(h.trips) AS perc_PU162,
       coalesce(max(CASE WHEN z.pu_location_id = 163 THEN z.n END), 0) / max(h.trips) AS perc_PU163,
       coalesce(max(CASE WHEN z.pu_location_id = 164 THEN z.n END), 0) / max(h.trips) AS perc_PU164,
       coalesce(max(CASE WHEN z.pu_location_id = 165 THEN z.n END), 0) / max(h.trips) AS perc_PU165,
       coalesce(max(CASE WHEN z.pu_location_id = 166 THEN z.n END), 0) / max(h.trips) AS perc_PU166,
       coalesce(max(CASE WHEN z.pu_location_id = 167 THEN z.n END), 0) / max(h.trips) AS perc_PU167,
       coalesce(max(CASE WHEN z.pu_location_id = 168 THEN z.n END), 0) / max(h.trips) AS perc_PU168,
       coalesce(max(CASE WHEN z.pu_location_id = 169 THEN z.n END), 0) / max(h.trips) AS perc_PU169,
       coalesce(max(CASE WHEN z.pu_location_id = 170 THEN z.n END), 0) / max(h.trips) AS perc_PU170,
       coalesce(max(CASE WHEN z.pu_location_id = 171 THEN z.n END), 0) / max(h.trips) AS perc_PU171,
       coalesce(max(CASE WHEN z.pu_location_id = 172 THEN z.n END), 0) / max(h.trips) AS perc_PU172,
       coalesce(max(CASE WHEN z.pu_location_id = 173 THEN z.n END), 0) / max(h.trips) AS perc_PU173,
       coalesce(max(CASE WHEN z.pu_location_id = 174 THEN z.n END), 0) / max(h.trips) AS perc_PU174,
       coalesce(max(CASE WHEN z.pu_location_id = 175 THEN z.n END), 0) / max(h.trips) AS perc_PU175,
       coalesce(max(CASE WHEN z.pu_location_id = 176 THEN z.n END), 0) / max(h.trips) AS perc_PU176,
       coalesce(max(CASE WHEN z.pu_location_id = 177 THEN z.n END), 0) / max(h.trips) AS perc_PU177,
       coalesce(max(CASE WHEN z.pu_location_id = 178 THEN z.n END), 0) / max(h.trips) AS perc_PU178,
       coalesce(max(CASE WHEN z.pu_location_id = 179 THEN z.n END), 0) / max(h.trips) AS perc_PU179,
       coalesce(max(CASE WHEN z.pu_location_id = 180 THEN z.n END), 0) / max(h.trips) AS perc_PU180,
       coalesce(max(CASE WHEN z.pu_location_id = 181 THEN z.n END), 0) / max(h.trips) AS perc_PU181,
       coalesce(max(CASE WHEN z.pu_location_id = 182 THEN z.n END), 0) / max(h.trips) AS perc_PU182,
       coalesce(max(CASE WHEN z.pu_location_id = 183 THEN z.n END), 0) / max(h.trips) AS perc_PU183,
       coalesce(max(CASE WHEN z.pu_location_id = 184 THEN z.n END), 0) / max(h.trips) AS perc_PU184,
       coalesce(max(CASE WHEN z.pu_location_id = 185 THEN z.n END), 0) / max(h.trips) AS perc_PU185,
       coalesce(max(CASE WHEN z.pu_location_id = 186 THEN z.n END), 0) / max(h.trips) AS perc_PU186,
       coalesce(max(CASE WHEN z.pu_location_id = 187 THEN z.n END), 0) / max(h.trips) AS perc_PU187,
       coalesce(max(CASE WHEN z.pu_location_id = 188 THEN z.n END), 0) / max(h.trips) AS perc_PU188,
       coalesce(max(CASE WHEN z.pu_location_id = 189 THEN z.n END), 0) / max(h.trips) AS perc_PU189,
       coalesce(max(CASE WHEN z.pu_location_id = 190 THEN z.n END), 0) / max(h.trips) AS perc_PU190,
       coalesce(max(CASE WHEN z.pu_location_id = 191 THEN z.n END), 0) / max(h.trips) AS perc_PU191,
       coalesce(max(CASE WHEN z.pu_location_id = 192 THEN z.n END), 0) / max(h.trips) AS perc_PU192,
       coalesce(max(CASE WHEN z.pu_location_id = 193 THEN z.n END), 0) / max(h.trips) AS perc_PU193,
       coalesce(max(CASE WHEN z.pu_location_id = 194 THEN z.n END), 0) / max(h.trips) AS perc_PU194,
       coalesce(max(CASE WHEN z.pu_location_id = 195 THEN z.n END), 0) / max(h.trips) AS perc_PU195,
       coalesce(max(CASE WHEN z.pu_location_id = 196 THEN z.n END), 0) / max(h.trips) AS perc_PU196,
       coalesce(max(CASE WHEN z.pu_location_id = 197 THEN z.n END), 0) / max(h.trips) AS perc_PU197,
       coalesce(max(CASE WHEN z.pu_location_id = 198 THEN z.n END), 0) / max(h.trips) AS perc_PU198,
       coalesce(max(CASE WHEN z.pu_location_id = 199 THEN z.n END), 0) / max(h.trips) AS perc_PU199,
       coalesce(max(CASE WHEN z.pu_location_id = 200 THEN z.n END), 0) / max(h.trips) AS perc_PU200,
       coalesce(max(CASE WHEN z.pu_location_id = 201 THEN z.n END), 0) / max(h.trips) AS perc_PU201,
       coalesce(max(CASE WHEN z.pu_location_id = 202 THEN z.n END), 0) / max(h.trips) AS perc_PU202,
       coalesce(max(CASE WHEN z.pu_location_id = 203 THEN z.n END), 0) / max(h.trips) AS perc_PU203,
       coalesce(max(CASE WHEN z.pu_location_id = 204 THEN z.n END), 0) / max(h.trips) AS perc_PU204,
       coalesce(max(CASE WHEN z.pu_location_id = 205 THEN z.n END), 0) / max(h.trips) AS perc_PU205,
       coalesce(max(CASE WHEN z.pu_location_id = 206 THEN z.n END), 0) / max(h.trips) AS perc_PU206,
       coalesce(max(CASE WHEN z.pu_location_id = 207 THEN z.n END), 0) / max(h.trips) AS perc_PU207,
       coalesce(max(CASE WHEN z.pu_location_id = 208 THEN z.n END), 0) / max(h.trips) AS perc_PU208,
       coalesce(max(CASE WHEN z.pu_location_id = 209 THEN z.n END), 0) / max(h.trips) AS perc_PU209,
       coalesce(max(CASE WHEN z.pu_location_id = 210 THEN z.n END), 0) / max(h.trips) AS perc_PU210,
       coalesce(max(CASE WHEN z.pu_location_id = 211 THEN z.n END), 0) / max(h.trips) AS perc_PU211,
       coalesce(max(CASE WHEN z.pu_location_id = 212 THEN z.n END), 0) / max(h.trips) AS perc_PU212,
       coalesce(max(CASE WHEN z.pu_location_id = 213 THEN z.n END), 0) / max(h.trips) AS perc_PU213,
       coalesce(max(CASE WHEN z.pu_location_id = 214 THEN z.n END), 0) / max(h.trips) AS perc_PU214,
       coalesce(max(CASE WHEN z.pu_location_id = 215 THEN z.n END), 0) / max(h.trips) AS perc_PU215,
       coalesce(max(CASE WHEN z.pu_location_id = 216 THEN z.n END), 0) / max(h.trips) AS perc_PU216,
       coalesce(max(CASE WHEN z.pu_location_id = 217 THEN z.n END), 0) / max(h.trips) AS perc_PU217,
       coalesce(max(CASE WHEN z.pu_location_id = 218 THEN z.n END), 0) / max(h.trips) AS perc_PU218,
       coalesce(max(CASE WHEN z.pu_location_id = 219 THEN z.n END), 0) / max(h.trips) AS perc_PU219,
       coalesce(max(CASE WHEN z.pu_location_id = 220 THEN z.n END), 0) / max(h.trips) AS perc_PU220,
       coalesce(max(CASE WHEN z.pu_location_id = 221 THEN z.n END), 0) / max(h.trips) AS perc_PU221,
       coalesce(max(CASE WHEN z.pu_location_id = 222 THEN z.n END), 0) / max(h.trips) AS perc_PU222,
       coalesce(max(CASE WHEN z.pu_location_id = 223 THEN z.n END), 0) / max(h.trips) AS perc_PU223,
       coalesce(max(CASE WHEN z.pu_location_id = 224 THEN z.n END), 0) / max(h.trips) AS perc_PU224,
       coalesce(max(CASE WHEN z.pu_location_id = 225 THEN z.n END), 0) / max(h.trips) AS perc_PU225,
       coalesce(max(CASE WHEN z.pu_location_id = 226 THEN z.n END), 0) / max(h.trips) AS perc_PU226,
       coalesce(max(CASE WHEN z.pu_location_id = 227 THEN z.n END), 0) / max(h.trips) AS perc_PU227,
       coalesce(max(CASE WHEN z.pu_location_id = 228 THEN z.n END), 0) / max(h.trips) AS perc_PU228,
       coalesce(max(CASE WHEN z.pu_location_id = 229 THEN z.n END), 0) / max(h.trips) AS perc_PU229,
       coalesce(max(CASE WHEN z.pu_location_id = 230 THEN z.n END), 0) / max(h.trips) AS perc_PU230,
       coalesce(max(CASE WHEN z.pu_location_id = 231 THEN z.n END), 0) / max(h.trips) AS perc_PU231,
       coalesce(max(CASE WHEN z.pu_location_id = 232 THEN z.n END), 0) / max(h.trips) AS perc_PU232,
       coalesce(max(CASE WHEN z.pu_location_id = 233 THEN z.n END), 0) / max(h.trips) AS perc_PU233,
       coalesce(max(CASE WHEN z.pu_location_id = 234 THEN z.n END), 0) / max(h.trips) AS perc_PU234,
       coalesce(max(CASE WHEN z.pu_location_id = 235 THEN z.n END), 0) / max(h.trips) AS perc_PU235,
       coalesce(max(CASE WHEN z.pu_location_id = 236 THEN z.n END), 0) / max(h.trips) AS perc_PU236,
       coalesce(max(CASE WHEN z.pu_location_id = 237 THEN z.n END), 0) / max(h.trips) AS perc_PU237,
       coalesce(max(CASE WHEN z.pu_location_id = 238 THEN z.n END), 0) / max(h.trips) AS perc_PU238,
       coalesce(max(CASE WHEN z.pu_location_id = 239 THEN z.n END), 0) / max(h.trips) AS perc_PU239,
       coalesce(max(CASE WHEN z.pu_location_id = 240 THEN z.n END), 0) / max(h.trips) AS perc_PU240,
       coalesce(max(CASE WHEN z.pu_location_id = 241 THEN z.n END), 0) / max(h.trips) AS perc_PU241,
       coalesce(max(CASE WHEN z.pu_location_id = 242 THEN z.n END), 0) / max(h.trips) AS perc_PU242,
       coalesce(max(CASE WHEN z.pu_location_id = 243 THEN z.n END), 0) / max(h.trips) AS perc_PU243,
       coalesce(max(CASE WHEN z.pu_location_id = 244 THEN z.n END), 0) / max(h.trips) AS perc_PU244,
       coalesce(max(CASE WHEN z.pu_location_id = 245 THEN z.n END), 0) / max(h.trips) AS perc_PU245,
       coalesce(max(CASE WHEN z.pu_location_id = 246 THEN z.n END), 0) / max(h.trips) AS perc_PU246,
       coalesce(max(CASE WHEN z.pu_location_id = 247 THEN z.n END), 0) / max(h.trips) AS perc_PU247,
       coalesce(max(CASE WHEN z.pu_location_id = 248 THEN z.n END), 0) / max(h.trips) AS perc_PU248,
       coalesce(max(CASE WHEN z.pu_location_id = 249 THEN z.n END), 0) / max(h.trips) AS perc_PU249,
       coalesce(max(CASE WHEN z.pu_location_id = 250 THEN z.n END), 0) / max(h.trips) AS perc_PU250,
       coalesce(max(CASE WHEN z.pu_location_id = 251 THEN z.n END), 0) / max(h.trips) AS perc_PU251,
       coalesce(max(CASE WHEN z.pu_location_id = 252 THEN z.n END), 0) / max(h.trips) AS perc_PU252,
       coalesce(max(CASE WHEN z.pu_location_id = 253 THEN z.n END), 0) / max(h.trips) AS perc_PU253,
       coalesce(max(CASE WHEN z.pu_location_id = 254 THEN z.n END), 0) / max(h.trips) AS perc_PU254,
       coalesce(max(CASE WHEN z.pu_location_id = 255 THEN z.n END), 0) / max(h.trips) AS perc_PU255,
       coalesce(max(CASE WHEN z.pu_location_id = 256 THEN z.n END), 0) / max(h.trips) AS perc_PU256,
       coalesce(max(CASE WHEN z.pu_location_id = 257 THEN z.n END), 0) / max(h.trips) AS perc_PU257,
       coalesce(max(CASE WHEN z.pu_location_id = 258 THEN z.n END), 0) / max(h.trips) AS perc_PU258,
       coalesce(max(CASE WHEN z.pu_location_id = 259 THEN z.n END), 0) / max(h.trips) AS perc_PU259,
       coalesce(max(CASE WHEN z.pu_location_id = 260 THEN z.n END), 0) / max(h.trips) AS perc_PU260,
       coalesce(max(CASE WHEN z.pu_location_id = 261 THEN z.n END), 0) / max(h.trips) AS perc_PU261,
       coalesce(max(CASE WHEN z.pu_location_id = 262 THEN z.n END), 0) / max(h.trips) AS perc_PU262,
       coalesce(max(CASE WHEN z.pu_location_id = 263 THEN z.n END), 0) / max(h.trips) AS perc_PU263,
       coalesce(max(CASE WHEN z.pu_location_id = 264 THEN z.n END), 0) / max(h.trips) AS perc_PU264,
       coalesce(max(CASE WHEN z.pu_location_id = 265 THEN z.n END), 0) / max(h.trips) AS perc_PU265,
       max(h.avg_tip) AS avg_tip, max(h.stddev_tip) AS stddev_tip, max(b.pref_payment) AS pref_payment
FROM h JOIN z ON h.hour = z.hour JOIN best b ON h.hour = b.hour
GROUP BY h.hour ORDER BY h.hour
