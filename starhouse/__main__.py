from starhouse.cli import main

raise SystemExit(main())
